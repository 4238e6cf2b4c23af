WITH records AS (
    SELECT row_id, state_name,
        {{cell 'ACCOUNT NAME'}} AS employer,
        {{cell 'ACCOUNT DBA NAME'}} AS dba,
        {{cell 'DATE RECEIVED'}} AS raw_opened,
        {{cell 'CLAIM AMOUNT'}} AS raw_claimed,
        {{cell 'AMOUNT ASSESSED'}} AS raw_assessed,
        {{cell 'PAYMENTS RECEIVED'}} AS raw_paid,
        {{cell 'CASE STATUS'}} AS raw_status
    FROM {{below_header 7}}
    WHERE state_name = 'Rhode Island'
    UNION ALL BY NAME
    SELECT row_id, state_name,
        {{cell 'Employer'}} AS employer,
        {{cell 'ER Local City'}} AS city,
        {{cell 'File Date'}} AS raw_opened,
        {{cell 'Closed Date'}} AS raw_closed,
        {{cell 'Amount Claimed'}} AS raw_claimed,
        {{cell 'Amount Assessed'}} AS raw_assessed,
        {{cell 'Violation Type'}} AS raw_category
    FROM {{below_header 4}}
    WHERE state_name = 'Washington'
    UNION ALL BY NAME
    SELECT row_id, state_name,
        {{cell 'OPENED DATE'}} AS raw_opened,
        {{cell 'CLOSED DATE'}} AS raw_closed,
        {{cell 'AMOUNT RECOVERED'}} AS raw_paid
    FROM {{below_header 1}}
    WHERE state_name = 'Wyoming'
)
{{canonical_records row_id}}
