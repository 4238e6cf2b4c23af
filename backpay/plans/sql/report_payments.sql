WITH {{report_rows}}
SELECT state_name,
    count(*) FILTER (amount_paid > 0) / if(count(amount_paid) > 0, count(*), NULL) AS paid_share,
    count(*) FILTER (amount_paid <> 0 AND amount_paid = coalesce(amount_assessed, amount_claimed))
        / if(count(amount_paid) > 0, count(*), NULL) AS paid_in_full_share,
    if(count(amount_paid) > 0, {{total amount_paid}}, NULL) AS total_paid,
    median(amount_paid) AS median_paid
FROM amount_rows
GROUP BY state_name
