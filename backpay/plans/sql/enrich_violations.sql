WITH reasoned AS (
    SELECT *,
        CASE WHEN case_status NOT IN {{status_names}} THEN 'unknown_status'
             WHEN state_name = 'Texas' THEN 'source_all_decided'
             WHEN case_status IN ('pending enforcement', 'affirmed', 'claimant_won', 'paid')
                THEN 'final_status'
             WHEN case_status <> 'closed' THEN 'incomplete_status'
             WHEN amount_paid IS NOT NULL THEN 'payment_recorded'
             WHEN amount_assessed > 0 THEN 'assessed_positive'
             WHEN amount_assessed <= 0 THEN 'assessed_not_positive'
             WHEN amount_claimed IS NULL THEN 'no_amounts'
             WHEN count(coalesce(amount_assessed, amount_paid)) OVER (PARTITION BY state_name) > 0
                THEN 'assessment_missing'
             ELSE 'undeterminable' END AS reason
    FROM ({{clean_violations}})
)
SELECT * EXCLUDE (reason),
    CASE WHEN reason NOT IN ('unknown_status', 'undeterminable')
        THEN reason IN ('source_all_decided', 'final_status', 'payment_recorded', 'assessed_positive')
    END AS case_decided_in_favor_of_claimant,
    reason AS case_decided_in_favor_of_claimant_reason,
    CASE WHEN amount_assessed >= 0 THEN amount_assessed WHEN amount_paid > 0 THEN amount_paid
        ELSE amount_claimed END AS overall_case_amount,
    floor({{days_until coalesce(date_closed, date_paid)}})::BIGINT AS case_duration
FROM reasoned
