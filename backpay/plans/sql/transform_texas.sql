WITH records AS (
    SELECT row_id, 'Texas' AS state_name, owner_corp_nm AS employer, dba_nm AS dba,
        filg_dt AS raw_opened, sts_dt AS raw_closed
    FROM coded_claims
    WHERE {{texas_awarded}}
    QUALIFY row_id = min(row_id) OVER (PARTITION BY wage_claim_id)
)
{{canonical_records row_id}}
