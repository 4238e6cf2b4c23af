SELECT state_name, count(*) AS total_rows,
    count(COLUMNS('^(case_status|amount_.*)$')) / count(*) AS "share_\0",
    count(COLUMNS('^date_(opened|closed)$')) / count(*) AS "share_\0",
    count(amount_assessed) + count(amount_paid) > 0 AS reports_awards
FROM ({{clean_violations}})
GROUP BY state_name
