SELECT state_name, count(v) AS n_amounts, {{total v}} AS total_amount, {{spread amount}}
FROM (SELECT state_name, overall_case_amount AS v FROM ({{amount_cohort}}))
GROUP BY state_name
