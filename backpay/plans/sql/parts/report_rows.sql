report_cases AS (
    FROM {{cases}} QUALIFY won OR NOT bool_or(won) OVER (PARTITION BY state_name)
), all_amount_rows AS (
    FROM report_cases WHERE state_name <> 'Texas'
    UNION ALL BY NAME
    FROM ({{ledger_awards}}) WHERE state_name IN (SELECT state_name FROM report_cases)
), amount_rows AS (
    FROM all_amount_rows
    QUALIFY count(coalesce(amount_claimed, amount_assessed, amount_paid))
        OVER (PARTITION BY state_name) > 0
)
