SELECT check_name, column_name, bad_value, count(*) AS n_rows, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM ({{failing_cells}}) GROUP BY ALL
