WITH {{report_rows}}, bins AS (
    SELECT 'duration' AS measure, * FROM ({{duration_bins}})
    UNION ALL
    SELECT 'amount', bin_no, lower_edge, upper_edge,
        format('${:,}', lower_edge) || if(is_last, '+', format('-${:,}', upper_edge))
    FROM {{bins 0, 100, 500, 1000, 2000, 5000, 10000, 999999}}
), measured AS (
    SELECT state_name, 'amount' AS measure, overall_case_amount AS v FROM amount_rows
    UNION ALL
    SELECT state_name, 'duration', case_duration FROM report_cases
    WHERE state_name IN (SELECT state_name FROM amount_rows)
)
SELECT state_name, measure, bin_no, lower_edge, upper_edge, label,
    count(*) FILTER (v > lower_edge AND v <= upper_edge) AS total_cases,
    total_cases / nullif(sum(total_cases) OVER (PARTITION BY state_name, measure), 0) AS share
FROM measured JOIN bins USING (measure)
GROUP BY state_name, measure, bin_no, lower_edge, upper_edge, label
