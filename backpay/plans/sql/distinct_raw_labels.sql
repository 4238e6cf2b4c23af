WITH uses AS (
    SELECT state_name, 'case_status' AS column_name, {{blank raw_status}} AS raw_label
    FROM claim_rows
    UNION ALL
    SELECT state_name, 'violation_category', item FROM ({{pieces claim_rows}})
)
SELECT state_name, column_name, raw_label, count(*) AS n_uses, count(mapped) > 0 AS is_mapped,
    row_number() OVER (PARTITION BY state_name, column_name ORDER BY raw_label) AS sort_no
FROM uses
LEFT JOIN (SELECT *, true AS mapped FROM ({{latest_maps}})) USING (state_name, column_name, raw_label)
WHERE raw_label IS NOT NULL
GROUP BY state_name, column_name, raw_label
