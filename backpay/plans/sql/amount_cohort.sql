SELECT case_uuid, state_name, amount_claimed, amount_assessed, amount_paid, overall_case_amount
FROM {{cases}}
WHERE won AND state_name <> 'Texas'
UNION ALL
{{ledger_awards}}
