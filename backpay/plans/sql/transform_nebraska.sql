WITH records AS (
    SELECT row_id, state_name,
        {{cell 'Business Name'}} AS employer,
        {{cell 'Citation Date'}} AS raw_closed,
        {{cell 'Citation Amount'}} AS raw_assessed,
        {{cell 'Paid'}} AS paid_in_full,
        CASE WHEN {{flag cells[list_position(header, 'Affirmed')]}} THEN 'affirmed'
             WHEN {{flag cells[list_position(header, 'Appeal')]}}
                THEN if({{cell 'Hearing Date'}} IS NULL, 'pending appeal', 'overturned')
             WHEN {{flag cells[list_position(header, 'Withdrawn')]}} THEN 'withdrawn'
             ELSE 'closed' END AS raw_status
    FROM {{below_header 0}}
    WHERE state_name = 'Nebraska'
)
{{canonical_records row_id}}
