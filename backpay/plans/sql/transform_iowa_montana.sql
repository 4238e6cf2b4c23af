WITH records AS (
    SELECT row_id, state_name,
        {{cell 'Account DBA Name'}} AS employer,
        {{cell 'Date Received'}} AS raw_opened,
        {{cell 'Claim Amount'}} AS raw_claimed,
        {{cell 'Amount Assessed'}} AS raw_assessed,
        {{cell 'Amount Received'}} AS raw_paid,
        if({{cell 'Amount Received'}} IS NULL, {{cell 'Case Status'}}, NULL) AS raw_status
    FROM {{below_header 0}}
    WHERE state_name = 'Iowa'
    UNION ALL BY NAME
    SELECT row_id, state_name,
        {{cell 'RESPONDENT_NAME'}} AS employer,
        {{cell 'CASE_RECEIVED'}} AS raw_opened,
        {{cell 'PETITIONER_CLAIMED'}} AS raw_claimed,
        {{cell 'PETITIONER_AMT_DUE'}} AS raw_assessed,
        {{cell 'PAYMENTS RCVD'}} AS raw_paid,
        if({{cell 'PAYMENTS RCVD'}} IS NULL, {{cell 'ICCU_CASE_STS_TYP_DESC'}}, NULL) AS raw_status
    FROM {{below_header 0}}
    WHERE state_name = 'Montana'
)
{{canonical_records row_id}}
