WITH lines AS (
    SELECT *,
        last_value({{cell 'dir_case_name'}} IGNORE NULLS)
            OVER (PARTITION BY file_id, sheet_no ORDER BY row_no) AS dir_case_name
    FROM export_rows
    JOIN (SELECT *, [{{snake_case h}} FOR h IN headings] AS header FROM ({{report_headers}}))
        USING (file_id, sheet_no)
    WHERE state_name = 'California' AND row_no > header_row
        AND regexp_matches({{cell 'dir_case_name'}}, 'Subtotal|Total') IS NOT TRUE
        AND {{blank cells[3]}} IS NULL AND {{has_values}}
), filled AS (
    SELECT row_id, file_id, sheet_no, dir_case_name,
        last_value({{cell 'account_name'}} IGNORE NULLS) OVER above AS account_name,
        last_value({{cell 'account_dba'}} IGNORE NULLS) OVER above AS account_dba,
        last_value({{cell 'date_of_docket'}} IGNORE NULLS) OVER above AS date_of_docket,
        last_value({{cell 'naics_code'}} IGNORE NULLS) OVER above AS naics_code,
        last_value({{cell 'role'}} IGNORE NULLS) OVER above AS role,
        last_value({{cell 'oda_decision_date'}} IGNORE NULLS) OVER above AS oda_decision_date,
        last_value({{cell 'case_status'}} IGNORE NULLS) OVER above AS case_status,
        last_value({{cell 'original_amount_payable_to_ee_s'}} IGNORE NULLS) OVER above AS claimed,
        last_value({{cell 'ee_s_amt_assessed'}} IGNORE NULLS) OVER above AS assessed,
        last_value({{cell 'ee_payments_rec_d'}} IGNORE NULLS) OVER above AS paid
    FROM lines
    WINDOW above AS (PARTITION BY file_id, sheet_no, dir_case_name ORDER BY row_no)
)
SELECT min(row_id) AS row_id, file_id, sheet_no, dir_case_name, account_name, account_dba,
    date_of_docket, naics_code, role, oda_decision_date, case_status, count(*) AS n_lines,
    sum({{amount claimed}}::DECIMAL(30, 6))::DOUBLE AS original_amount_payable_to_ee_s,
    sum({{amount assessed}}::DECIMAL(30, 6))::DOUBLE AS ee_s_amt_assessed,
    sum({{amount paid}}::DECIMAL(30, 6))::DOUBLE AS ee_payments_rec_d
FROM filled
GROUP BY ALL
