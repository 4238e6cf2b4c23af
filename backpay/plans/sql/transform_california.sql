WITH records AS (
    SELECT row_id, 'California' AS state_name, account_name AS employer,
        date_of_docket AS raw_opened, oda_decision_date AS raw_closed,
        original_amount_payable_to_ee_s::DECIMAL(30, 6)::VARCHAR AS raw_claimed,
        ee_s_amt_assessed::DECIMAL(30, 6)::VARCHAR AS raw_assessed,
        ee_payments_rec_d::DECIMAL(30, 6)::VARCHAR AS raw_paid
    FROM ({{flatten_claim_reports}})
)
{{canonical_records row_id}}
