WITH records AS (
    SELECT row_id, state_name,
        {{cell 'Employer'}} AS employer,
        {{cell 'Received'}} AS raw_opened,
        {{cell 'Closed'}} AS raw_closed,
        {{cell 'Wages'}} AS raw_claimed,
        {{cell 'Amount'}} AS raw_paid,
        {{cell 'Notes'}} AS raw_status
    FROM (SELECT * REPLACE (header[:12] AS header) FROM {{with_file_header}})
    WHERE state_name = 'Kansas'
        AND (sheet_no <> 0 OR row_no <> 0)
        AND {{cell 'Notes'}} IS DISTINCT FROM 'Notes'
)
{{canonical_records row_id}}
