SELECT *, row_number() OVER (ORDER BY total_cases DESC, reason)::INTEGER AS sort_no
FROM (
    SELECT case_decided_in_favor_of_claimant_reason AS reason, won, count(*) AS total_cases
    FROM {{cases}}
    WHERE case_decided_in_favor_of_claimant IS NOT NULL
    GROUP BY ALL
)
