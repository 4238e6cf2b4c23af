WITH records AS (
    SELECT row_id, state_name,
        {{cell 'Account Name'}} AS employer,
        {{cell 'Date Received'}} AS raw_opened,
        {{cell 'Complaint Type'}} AS raw_category,
        {{cell 'Case Status'}} AS raw_status,
        {{cell 'Claim Amount'}} AS raw_claimed,
        {{cell 'Amount Assessed'}} AS raw_assessed,
        {{cell 'Payment Received'}} AS raw_paid
    FROM {{below_header 0}}
    WHERE state_name = 'Ohio'
        AND file_kind = 'claims' AND raw_opened IS NOT NULL
    UNION ALL BY NAME
    SELECT row_id, state_name,
        {{cell 'FolderName'}} AS employer,
        {{cell 'InDate'}} AS raw_opened,
        {{cell 'FolderType'}} AS raw_category,
        {{cell 'StatusDesc'}} AS raw_status
    FROM {{below_header 5}}
    WHERE state_name = 'Ohio'
        AND file_kind = 'folders' AND raw_opened IS NOT NULL
)
{{canonical_records row_id}}
