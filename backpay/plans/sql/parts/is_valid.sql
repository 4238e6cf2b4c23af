(state_name IN {{state_names}}
AND coalesce(violation_category IN {{category_names}}, true)
AND coalesce(case_status IN {{status_names}}, true)
AND NOT coalesce(case_status = 'open' AND amount_paid <> 0, false))
