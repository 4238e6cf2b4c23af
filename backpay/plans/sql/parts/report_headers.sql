SELECT file_id, sheet_no, row_no AS header_row, cells AS headings
FROM export_rows
WHERE state_name = 'California'
    AND (contains(cells[2], 'DIR Case Name')
        OR row_no = 0 AND len([c FOR c IN cells IF contains(c, 'DIR Case Name')]) > 0)
QUALIFY row_no = min(row_no) OVER (PARTITION BY file_id, sheet_no)
