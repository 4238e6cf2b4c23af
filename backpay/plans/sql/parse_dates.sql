SELECT row_id,
    {{date raw_opened}} AS date_opened,
    {{date raw_paid_date}} AS date_paid,
    {{date raw_closed}} AS date_closed
FROM claim_rows
