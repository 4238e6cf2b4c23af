WITH {{report_rows}}, of_cases AS (
    SELECT state_name, NOT bool_or(won) AS no_wins, count(*) AS n_cases,
        bool_or(date_opened IS NOT NULL AND coalesce(date_closed, date_paid) IS NOT NULL) AS timed
    FROM report_cases
    GROUP BY state_name
)
SELECT state_name, no_wins, n_cases AS report_cases, count(a.state_name) AS amount_rows,
    count(coalesce(amount_claimed, amount_assessed, amount_paid)) > 0 AS has_amounts,
    count(amount_claimed) > 0 AS has_claimed, count(amount_paid) > 0 AS has_paid,
    timed AS has_duration,
    CASE WHEN has_claimed THEN 'amount_claimed' WHEN count(amount_assessed) > 0 THEN 'amount_assessed'
        WHEN has_paid THEN 'amount_paid' END AS amount_field
FROM of_cases LEFT JOIN all_amount_rows a USING (state_name)
GROUP BY state_name, no_wins, n_cases, timed
