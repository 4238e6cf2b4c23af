WITH cohort AS ({{amount_cohort}}), paying AS (
    SELECT state_name FROM cohort GROUP BY state_name
    HAVING count(amount_paid) > 0 AND count(amount_claimed) + count(amount_assessed) > 0
)
SELECT count(*) AS total_cases,
    count(*) FILTER (won) AS won_cases,
    won_cases / nullif(total_cases, 0) AS win_rate,
    count(*) FILTER (won AND any_amount IS NOT NULL) AS won_with_amounts,
    count(*) FILTER (won AND any_amount IS NULL AND state_name <> 'Texas') AS won_without_amounts,
    won_without_amounts / nullif(won_cases, 0) AS without_amounts_share,
    count(*) FILTER (case_status = 'amount exceeds statutory limit') AS over_limit_cases,
    (SELECT {{total overall_case_amount}} FROM cohort) AS total_amount,
    (SELECT {{total amount_paid}} FROM cohort WHERE state_name IN (FROM paying)) AS total_paid
FROM (SELECT *, coalesce(amount_claimed, amount_assessed, amount_paid) AS any_amount FROM {{cases}})
