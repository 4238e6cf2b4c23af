WITH amounts AS (
    SELECT case_uuid, state_name, overall_case_amount FROM {{cases}} WHERE state_name <> 'Texas'
    UNION ALL
    SELECT case_uuid, state_name, overall_case_amount FROM ({{ledger_awards}})
), thresholds AS (
    SELECT state_name, {{plain_number felony_theft_threshold}} AS felony_theft_threshold
    FROM felony_thresholds
    QUALIFY line_no = min(line_no) OVER (PARTITION BY state_name)
)
SELECT *, coalesce(overall_case_amount >= felony_theft_threshold, false) AS reaches_threshold
FROM amounts LEFT JOIN thresholds USING (state_name)
