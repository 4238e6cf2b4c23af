SELECT state_name, count(*) AS total_cases, count(*) FILTER (won) AS won_cases,
    won_cases / total_cases AS win_rate,
    {{total if(won, overall_case_amount, NULL)}} AS total_amount,
    median(overall_case_amount) FILTER (won) AS median_amount
FROM {{cases}}
GROUP BY state_name
