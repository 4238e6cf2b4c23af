SELECT row_id, piece,
    concat_ws('/', state_name, 'record', row_id) AS case_uuid,
    case_uuid || '#' || piece AS violation_uuid,
    {{content_columns}}
FROM ({{traced claim_rows}})
WHERE NOT dropped AND {{is_valid}}
