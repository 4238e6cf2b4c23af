SELECT state_name, column_name, raw_label, nullif(canonical, '') AS canonical
FROM value_maps
QUALIFY line_no = max(line_no) OVER (PARTITION BY state_name, column_name, raw_label)
