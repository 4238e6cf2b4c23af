(SELECT r.*, h.cells AS header
FROM export_rows r
LEFT JOIN (FROM export_rows WHERE sheet_no = 0 AND row_no = 0) h USING (state_name, file_id))
