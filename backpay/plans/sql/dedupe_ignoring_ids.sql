SELECT * FROM ({{clean_violations}})
QUALIFY row_id = min(row_id) OVER (PARTITION BY {{content_columns}})
