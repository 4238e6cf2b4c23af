WITH updated AS MATERIALIZED ({{refresh_changed_states}})
FROM (
    -- The analyses read the updated table, in which no case spans states.
    WITH violations AS (
        SELECT * EXCLUDE (origin) REPLACE (to_json([state_name, case_uuid])::VARCHAR AS case_uuid) FROM updated
    ), facts AS (
        SELECT state_name, origin = 'incoming' AS is_incoming FROM updated
        UNION ALL BY NAME
        SELECT state_name, won FROM {{cases}}
        UNION ALL BY NAME
        SELECT state_name, overall_case_amount AS v FROM ({{amount_cohort}})
        UNION ALL BY NAME
        SELECT state_name, reaches_threshold FROM ({{felony_cases}})
    )
    SELECT coalesce(state_name, 'total') AS state_name, coalesce(bool_or(is_incoming), false) AS changed,
        count(is_incoming) AS violation_rows, count(won) AS cases, count(*) FILTER (won) AS won_cases,
        {{total v}} AS total_amount, quantile_cont(v, 0.25) AS q1_amount, median(v) AS median_amount,
        quantile_cont(v, 0.75) AS q3_amount, count(*) FILTER (reaches_threshold) AS n_reaching
    FROM facts GROUP BY ROLLUP (state_name)
)
