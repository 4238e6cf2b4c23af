SELECT bin_no, lower_edge, upper_edge, label, count(v) AS total_cases,
    total_cases / nullif(sum(total_cases) OVER (), 0) AS share
FROM ({{duration_bins}})
LEFT JOIN (SELECT floor({{days_until date_closed}}) AS v FROM {{cases}} WHERE won)
    ON v > lower_edge AND v <= upper_edge
GROUP BY bin_no, lower_edge, upper_edge, label
