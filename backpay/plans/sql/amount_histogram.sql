SELECT bin_no, lower_edge, upper_edge,
    format('${:,}', lower_edge) || if(is_last, '+', format(' - ${:,}', upper_edge)) AS label,
    count(overall_case_amount) AS total_cases,
    total_cases / nullif(sum(total_cases) OVER (), 0) AS share
FROM {{bins 0, 100, 500, 1000, 2500, 5000, 10000, 50000, 100000, 500000, 1000000, 99999999999999}}
LEFT JOIN ({{amount_cohort}})
    ON overall_case_amount > lower_edge AND overall_case_amount <= upper_edge
GROUP BY bin_no, lower_edge, upper_edge, is_last
