SELECT check_name, column_name, bad_value, count(*) AS n_rows FROM ({{failing_cells}}) GROUP BY ALL
