SELECT coalesce(state_name, 'total') AS state_name, count(*) AS n_rows,
    count(DISTINCT case_uuid) AS cases, count(DISTINCT {{name_key employer_name}}) AS employers
FROM violations
GROUP BY ROLLUP (state_name)
