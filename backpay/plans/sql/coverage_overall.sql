WITH filled AS (
    UNPIVOT (
        SELECT won, COLUMNS('^(case_status|amount_.*|date_opened|date_closed)$') IS NOT NULL
        FROM {{cases}}
    ) ON COLUMNS(* EXCLUDE (won)) INTO NAME column_name VALUE is_filled
), wanted AS (
    SELECT cohort, unnest(['case_status', 'amount_claimed', 'amount_assessed', 'amount_paid',
        'date_opened', 'date_closed']) AS column_name
    FROM (VALUES ('all'), ('won')) cohorts(cohort)
)
SELECT cohort, column_name, avg(is_filled::INTEGER) FILTER (cohort = 'all' OR won) AS filled_share
FROM wanted LEFT JOIN filled USING (column_name)
GROUP BY cohort, column_name
