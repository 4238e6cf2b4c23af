SELECT wage_claim_id, row_id, owner_corp_nm, fk_vcmplnt_stscd,
    coalesce(fk_vcmplnt_stscd IN (950, 970, 999), false) AS is_paid,
    count(*) OVER (PARTITION BY wage_claim_id) AS n_rows
FROM coded_claims
WHERE {{texas_awarded}}
QUALIFY row_id = min(row_id) OVER (PARTITION BY wage_claim_id)
