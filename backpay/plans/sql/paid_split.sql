SELECT unnest([true, false]) AS is_paid, unnest([paid, n - paid]) AS total_cases,
    unnest([paid, n - paid]) / nullif(n, 0) AS share
FROM (
    SELECT sum(paid_cases)::BIGINT AS paid, sum(total_cases)::BIGINT AS n
    FROM ({{recovery_by_state}})
)
