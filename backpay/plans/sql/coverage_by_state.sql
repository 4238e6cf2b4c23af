SELECT cohort, state_name, count(*) AS total_cases,
    count(COLUMNS('^(case_status|amount_.*)$')) / count(*) AS "cases_with_\0",
    count(COLUMNS('^date_(opened|closed)$')) / count(*) AS "cases_with_\0"
FROM (SELECT *, unnest(if(won, ['all', 'won'], ['all'])) AS cohort FROM {{cases}})
GROUP BY cohort, state_name
