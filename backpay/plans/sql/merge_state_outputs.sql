WITH typed AS (
    SELECT * REPLACE (
            {{date date_opened}} AS date_opened,
            {{date date_paid}} AS date_paid,
            {{date date_closed}} AS date_closed,
            {{plain_number amount_claimed}} AS amount_claimed,
            {{plain_number amount_assessed}} AS amount_assessed,
            {{plain_number amount_paid}} AS amount_paid),
        list_count([date_opened, date_paid, date_closed]) AS n_dates,
        list_count([amount_claimed, amount_assessed, amount_paid]) AS n_amounts
    FROM ({{state_lines}})
)
SELECT row_id, {{canonical_columns}}
FROM typed
WHERE case_uuid IS NOT NULL AND violation_uuid IS NOT NULL AND {{is_valid}}
    AND n_dates = list_count([date_opened, date_paid, date_closed])
    AND n_amounts = list_count([amount_claimed, amount_assessed, amount_paid])
QUALIFY row_id = min(row_id) OVER (PARTITION BY violation_uuid)
