WITH counts AS (
    SELECT 'status_code' AS method,
        count(*) FILTER (fk_vcmplnt_stscd IN (950, 970, 999)) AS paid_claims,
        count(*) AS total_claims
    FROM coded_claims
    WHERE row_id IN (SELECT min(row_id) FROM coded_claims GROUP BY wage_claim_id)
        AND wage_claim_id IS NOT NULL
        AND (fk_vcmplnt_stscd IN (950, 970, 999) OR awarded = 'YES')
        AND fk_vcmplnt_stscd IS DISTINCT FROM 975
    UNION ALL
    SELECT 'ledger_amount', count(*) FILTER (paid <> 0), count(*)
    FROM ({{enrich_ledger}})
    WHERE claimed IS DISTINCT FROM 0
)
SELECT method, paid_claims, total_claims - paid_claims AS unpaid_claims, total_claims,
    paid_claims / nullif(total_claims, 0) AS paid_share
FROM counts
