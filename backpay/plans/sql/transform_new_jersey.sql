WITH records AS (
    SELECT row_id, state_name,
        {{cell 'Employer Trade Name'}} AS employer,
        {{cell 'Case Entry Date'}} AS raw_opened,
        {{cell 'Final Wages'}} AS raw_assessed,
        {{cell 'Case Status'}} AS raw_status,
        if(balance > 0, wages - balance, wages)::VARCHAR AS raw_paid
    FROM (
        SELECT *,
            {{amount cells[list_position(header, 'Final Wages')]}}::DECIMAL(30, 8) AS wages,
            {{amount cells[list_position(header, 'Outstanding Wages')]}}::DECIMAL(30, 8) AS balance
        FROM {{below_header 0}}
    )
    WHERE state_name = 'New Jersey'
)
{{canonical_records row_id}}
