SELECT row_id, piece, state_name, violation_category, case_status
FROM ({{recoded claim_rows}})
WHERE NOT dropped
