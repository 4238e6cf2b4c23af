WITH records AS (
    SELECT row_id, state_name,
        {{cell 'Account Name'}} AS employer,
        {{cell 'Account DBA name'}} AS dba,
        {{cell 'CASE_DATE'}} AS raw_opened,
        {{cell 'Claim Types'}} AS raw_category,
        {{cell 'Claim Amount'}} AS raw_claimed,
        {{cell 'Amount Assessed'}} AS raw_assessed,
        {{cell 'Deposits'}} AS raw_paid,
        {{cell 'Case Status'}} AS raw_status
    FROM {{below_header 0}}
    WHERE state_name = 'New York'
)
{{canonical_records row_id, piece}}
