SELECT state_name, category, count(*) AS total_cases, count(*) FILTER (won) AS won_cases,
    {{total if(won, overall_case_amount, NULL)}} AS total_amount,
    median(overall_case_amount) FILTER (won) AS median_amount
FROM {{cases}}
JOIN (
    SELECT DISTINCT case_uuid, coalesce(violation_category, 'unspecified') AS category FROM violations
) USING (case_uuid)
GROUP BY state_name, category
