-- The summary that a full rebuild returns, given the table that it built as "violations".
SELECT state_name, violation_rows, total_cases AS cases, won_cases,
    coalesce(cohort.total_amount, 0) AS total_amount, cohort.median_amount,
    has_amounts AND state_name NOT IN ('Colorado', 'West Virginia') AS has_report
FROM (SELECT state_name, count(*) AS violation_rows FROM violations GROUP BY state_name)
JOIN ({{won_amounts_by_state}}) USING (state_name)
JOIN ({{report_availability}}) USING (state_name)
LEFT JOIN ({{amount_summary_by_state}}) cohort USING (state_name)
