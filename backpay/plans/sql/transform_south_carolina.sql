WITH lines AS (
    SELECT *, if({{blank cells[1]}} IS NULL, NULL, nullif(lower({{strip cells[1]}}), '')) AS case_key
    FROM {{below_header 0}}
    WHERE state_name = 'South Carolina'
), amounts AS (
    SELECT file_id, case_key, row_id AS amount_row, {{cell 'Wage Due Amt.'}} AS raw_assessed,
        {{cell 'Amt. Paid'}} AS raw_paid, {{cell 'Type Citation'}} AS raw_category
    FROM lines
    WHERE sheet_name = 'Sheet2'
), records AS (
    SELECT row_id, state_name, raw_assessed, raw_paid, raw_category,
        (row_number() OVER (PARTITION BY row_id ORDER BY amount_row) - 1)::INTEGER AS match_no,
        {{cell 'Respondent'}} AS employer, {{cell 'Received'}} AS raw_opened,
        {{cell 'Closed'}} AS raw_closed, {{cell 'Status'}} AS raw_status
    FROM lines LEFT JOIN amounts USING (file_id, case_key)
    WHERE sheet_name = 'Sheet1'
)
{{canonical_records row_id, match_no}}
