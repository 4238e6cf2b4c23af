SELECT state_name, count(v) AS n_cases, {{spread days}}
FROM (SELECT state_name, floor({{days_until date_closed}}) AS v FROM {{cases}} WHERE won)
GROUP BY state_name
HAVING n_cases >= 2
