(SELECT r.*, h.cells AS header
FROM export_rows r
LEFT JOIN (FROM export_rows WHERE row_no = $1) h USING (state_name, file_id, sheet_no)
WHERE r.row_no > $1)
