SELECT r.state_name, received_at::DATE AS received_day, count(*) AS n_records,
    count(*) FILTER ({{blank raw_status}} NOT IN {{status_names}} AND raw_label IS NULL)
        AS n_unmapped,
    {{total if(claimed >= 0, claimed, NULL)}} AS total_claimed
FROM (SELECT *, {{amount raw_claimed}} AS claimed FROM claim_rows) r
LEFT JOIN ({{latest_maps}}) m
    ON m.state_name = r.state_name AND column_name = 'case_status' AND raw_label = raw_status
WHERE received_at IS NOT NULL
GROUP BY r.state_name, received_day
