SELECT unnest([true, false]) AS reaches_threshold, unnest([n_reaching, n_below]) AS total_cases,
    unnest([n_reaching, n_below]) / nullif(n_reaching + n_below, 0) AS share
FROM ({{felony_by_state}})
WHERE state_name = 'total'
