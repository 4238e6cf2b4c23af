SELECT state_name, count(*) AS total_cases, count(*) FILTER (amount_paid > 0) AS paid_cases,
    {{total amount_paid}} AS total_paid, paid_cases / total_cases AS paid_share
FROM {{cases}}
WHERE won AND state_name <> 'Texas'
GROUP BY state_name
HAVING count(amount_paid) > 0 AND count(amount_claimed) + count(amount_assessed) > 0
UNION ALL
SELECT 'Texas', total_claims, paid_claims, NULL, paid_share
FROM ({{texas_payment_check}})
WHERE method = 'status_code'
