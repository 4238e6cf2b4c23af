SELECT count(v) AS n_amounts, {{total v}} AS total_amount, {{spread amount}}
FROM (SELECT overall_case_amount AS v FROM ({{amount_cohort}}))
