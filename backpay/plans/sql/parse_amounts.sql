SELECT row_id,
    {{amount raw_claimed}} AS amount_claimed,
    {{amount raw_assessed}} AS amount_assessed,
    {{amount raw_paid}} AS amount_paid
FROM claim_rows
