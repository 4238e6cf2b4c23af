WITH records AS (
    SELECT row_id, state_name,
        {{cell 'Employer'}} AS employer,
        {{cell 'ClaimReceived'}} AS raw_opened,
        {{cell 'Date Paid'}} AS raw_paid_date,
        {{cell 'Amount Claimed'}} AS raw_claimed,
        {{cell 'Disposition'}} AS raw_status,
        {{cell 'Net Paid'}} AS raw_paid,
        if({{flag cells[list_position(header, 'Wages Owed?')]}},
            {{cell 'Amount Claimed'}}, NULL) AS raw_assessed
    FROM {{below_header 0}}
    WHERE state_name = 'Indiana'
        AND list_contains(header, 'Amount Claimed')
    UNION ALL BY NAME
    SELECT row_id, state_name,
        {{cell 'Employer Name'}} AS employer,
        {{cell 'Date Received'}} AS raw_opened,
        {{cell 'Amount of Claim'}} AS raw_claimed,
        {{cell 'Claim Status'}} AS raw_status,
        {{cell 'Net Paid'}} AS raw_paid,
        if({{flag cells[list_position(header, 'Determination (Are Wages Owed)')]}},
            {{cell 'Amount of Claim'}}, NULL) AS raw_assessed
    FROM {{below_header 0}}
    WHERE state_name = 'Indiana'
        AND list_contains(header, 'Amount Claimed') IS NOT TRUE
)
{{canonical_records row_id}}
