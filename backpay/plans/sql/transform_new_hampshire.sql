WITH records AS (
    SELECT row_id, state_name,
        {{cell 'Claim Against Employer'}} AS employer,
        {{cell 'Amount Requested'}} AS raw_claimed,
        {{cell 'Amount Collected'}} AS raw_paid,
        {{cell 'Claim Status'}} AS raw_status,
        try_strptime(
            regexp_extract(
                {{strip cells[list_position(header, 'Received Year')]}}
                || '|' || {{strip cells[list_position(header, 'Received Month')]}}
                || '|' || {{strip cells[list_position(header, 'Received Day')]}},
                '^\d{4}\|(\d\d?|[A-Za-z]+)\|\d\d?$'),
            ['%Y|%m|%d', '%Y|%B|%d', '%Y|%b|%d'])::VARCHAR AS raw_opened
    FROM {{below_header 0}}
    WHERE state_name = 'New Hampshire'
)
{{canonical_records row_id}}
