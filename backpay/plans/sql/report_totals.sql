WITH {{report_rows}}
SELECT state_name, total_cases, first_date, total_amount, median_amount, median_days
FROM (
    SELECT state_name, count(*) AS total_cases, median(case_duration::DOUBLE) AS median_days,
        coalesce(min(date_opened), min(date_closed), min(date_paid)) AS first_date
    FROM report_cases GROUP BY state_name
) JOIN (
    SELECT state_name, {{total overall_case_amount}} AS total_amount,
        median(overall_case_amount) AS median_amount
    FROM amount_rows GROUP BY state_name
) USING (state_name)
