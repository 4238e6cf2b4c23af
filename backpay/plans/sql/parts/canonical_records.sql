, whole_records AS (
    FROM records UNION ALL BY NAME SELECT *, NULL::INTEGER AS match_no FROM claim_rows WHERE false
)
SELECT $1,
    concat_ws('/', state_name, 'export', row_id, match_no) AS case_uuid,
    case_uuid || '#' || piece AS violation_uuid,
    {{content_columns}}
FROM ({{traced whole_records}})
WHERE NOT dropped AND {{is_valid}}
