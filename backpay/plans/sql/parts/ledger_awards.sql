SELECT NULL::VARCHAR AS case_uuid, 'Texas' AS state_name, claimed AS amount_claimed,
    award_am AS amount_assessed, paid AS amount_paid, overall_case_amount
FROM ({{enrich_ledger}})
WHERE award_am > 0
