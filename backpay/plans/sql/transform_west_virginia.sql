WITH records AS (
    SELECT row_id, state_name,
        {{cell 'Company/ Person'}} AS employer,
        {{cell 'Complaint Type'}} AS raw_category,
        {{cell 'Date Assigned'}} AS raw_opened,
        {{cell 'Case Closed'}} AS raw_closed
    FROM {{below_header 0}}
    WHERE state_name = 'West Virginia'
        AND {{has_values}}
)
{{canonical_records row_id}}
