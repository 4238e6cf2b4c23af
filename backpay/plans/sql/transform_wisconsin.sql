WITH records AS (
    SELECT row_id, state_name,
        last_value({{cell 'Respondent'}} IGNORE NULLS) OVER above AS employer,
        last_value({{cell 'Received Date'}} IGNORE NULLS) OVER above AS raw_opened,
        last_value({{cell 'Category Description'}} IGNORE NULLS) OVER above AS raw_category,
        {{cell 'Amount Assessed'}} AS raw_assessed,
        {{cell 'Payment Received'}} AS raw_paid,
        if(raw_paid IS NULL, last_value({{cell 'Case Status'}} IGNORE NULLS) OVER above, NULL)
            AS raw_status
    FROM {{below_header 0}}
    WHERE state_name = 'Wisconsin'
    WINDOW above AS (PARTITION BY file_id, sheet_no ORDER BY row_no)
)
{{canonical_records row_id}}
