SELECT count(v) AS n_cases, {{spread days}}
FROM (SELECT {{days_until date_closed}} AS v FROM {{cases}} WHERE won)
