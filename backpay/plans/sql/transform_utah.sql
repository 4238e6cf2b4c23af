WITH lines AS (
    SELECT *, {{blank cells[1]}} AS case_no, {{blank cells[2]}} AS second_cell
    FROM export_rows
    WHERE state_name = 'Utah' AND len([c FOR c IN cells IF CASE file_kind
        WHEN 'amounts' THEN contains(c, 'Total') OR contains(c, 'Amount')
        WHEN 'dates' THEN contains(c, 'Action Description')
        ELSE contains(c, 'Case Number') OR contains(c, 'Relationship Type') END]) = 0
), dates AS (
    SELECT case_no, first(second_cell ORDER BY row_id) AS raw_opened
    FROM lines WHERE file_kind = 'dates' GROUP BY case_no
), employers AS (
    SELECT case_no, string_agg(second_cell, ',' ORDER BY first_row) AS employer
    FROM (
        SELECT case_no, second_cell, min(row_id) AS first_row
        FROM lines WHERE file_kind = 'employers' GROUP BY ALL
    )
    GROUP BY case_no
), records AS (
    SELECT row_id, state_name, employer, raw_opened, cells[2] AS raw_claimed,
        cells[3] AS raw_assessed, cells[4] AS raw_paid,
        if({{blank cells[4]}} IS NULL, cells[5], NULL) AS raw_status
    FROM lines LEFT JOIN dates USING (case_no) LEFT JOIN employers USING (case_no)
    WHERE file_kind = 'amounts'
)
{{canonical_records row_id}}
