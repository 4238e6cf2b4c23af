SELECT {{name_key employer_name}} AS employer_key, count(*) AS won_cases,
    count(DISTINCT state_name) AS n_states, {{total overall_case_amount}} AS total_amount,
    {{total amount_paid}} AS total_paid, min(date_opened) AS first_opened,
    max(date_opened) AS last_opened
FROM {{cases}}
WHERE won AND employer_key IS NOT NULL
GROUP BY employer_key
HAVING won_cases >= 2
