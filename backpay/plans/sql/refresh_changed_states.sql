WITH incoming AS ({{merge_state_outputs}}), changed AS (
    SELECT state_name FROM incoming
    WHERE row_id IN (SELECT row_id FROM state_outputs WHERE written_at > TIMESTAMP '2022-12-01')
)
SELECT 'stored' AS origin, * FROM violations WHERE state_name NOT IN (FROM changed)
UNION ALL
SELECT 'incoming', * FROM incoming WHERE state_name IN (FROM changed)
