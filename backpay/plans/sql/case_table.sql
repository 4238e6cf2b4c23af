SELECT * FROM ({{enrich_violations}})
QUALIFY row_id = min(row_id) OVER (PARTITION BY case_uuid)
