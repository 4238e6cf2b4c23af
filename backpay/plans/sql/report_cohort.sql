WITH {{report_rows}}
SELECT case_uuid, state_name, overall_case_amount, case_duration, NOT won AS no_wins
FROM report_cases
