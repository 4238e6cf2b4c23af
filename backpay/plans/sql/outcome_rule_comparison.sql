WITH compared AS (
    SELECT *, case_decided_in_favor_of_claimant_reason AS reason,
        CASE WHEN reason IN ('source_all_decided', 'final_status') THEN true
             WHEN reason IN ('unknown_status', 'incomplete_status') THEN false
             WHEN amount_assessed > 0 OR amount_assessed IS NULL AND amount_paid > 0 THEN true
             ELSE false END AS documented
    FROM {{cases}}
)
SELECT state_name, count(*) AS total_cases,
    count(*) FILTER (won) AS won_standard,
    count(*) FILTER (documented) AS won_documented,
    count(*) FILTER (won <> documented) AS changed_cases,
    median(case_duration::DOUBLE) AS median_days_standard,
    median(floor({{days_until coalesce(date_paid, date_closed)}})) AS median_days_documented
FROM compared
GROUP BY state_name
