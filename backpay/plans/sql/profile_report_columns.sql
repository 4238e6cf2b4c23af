WITH headings AS (
    SELECT file_id, sheet_no, unnest(range(len(headings)))::INTEGER AS column_no, header_row,
        unnest(headings) AS heading
    FROM ({{report_headers}})
)
SELECT file_id, sheet_no, column_no, header_row,
    {{blank heading}} AS raw_name,
    {{snake_case heading}} AS clean_name,
    count({{blank cells[column_no + 1]}}) FILTER (row_no > header_row) AS n_filled,
    n_filled = 0 AS is_empty
FROM headings JOIN export_rows USING (file_id, sheet_no)
WHERE state_name = 'California'
GROUP BY file_id, sheet_no, column_no, header_row, heading
