state_name, employer_name, employer_dba_name, employer_city, violation_category, case_status,
date_opened, date_paid, date_closed, amount_claimed, amount_assessed, amount_paid
