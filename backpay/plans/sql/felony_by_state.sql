SELECT coalesce(state_name, 'total') AS state_name, felony_theft_threshold,
    count(*) FILTER (NOT reaches_threshold) AS n_below,
    count(*) FILTER (reaches_threshold) AS n_reaching,
    count(*) AS total_cases,
    n_reaching / nullif(total_cases, 0) AS share
FROM ({{felony_cases}})
GROUP BY GROUPING SETS ((state_name, felony_theft_threshold), ())
