SELECT coalesce(state_name, 'total') AS state_name,
    quantile_cont(v, 0.1) AS p10_amount, quantile_cont(v, 0.25) AS p25_amount, quantile_cont(v, 0.5) AS p50_amount,
    quantile_cont(v, 0.75) AS p75_amount, quantile_cont(v, 0.9) AS p90_amount, quantile_cont(v, 0.99) AS p99_amount
FROM (SELECT state_name, overall_case_amount AS v FROM ({{amount_cohort}}))
GROUP BY ROLLUP (state_name) HAVING count(v) > 0
