SELECT row_id, piece,
    concat_ws('/', state_name, 'record', row_id) AS case_uuid,
    case_uuid || '#' || piece AS violation_uuid,
    {{content_columns}},
    concat_ws('; ',
        if(state_name NOT IN {{state_names}}, 'domain: state_name', NULL),
        if(violation_category NOT IN {{category_names}}, 'domain: violation_category', NULL),
        if(case_status NOT IN {{status_names}}, 'domain: case_status', NULL),
        if(case_status = 'open' AND amount_paid <> 0, 'open_paid: amount_paid', NULL)
    ) AS rejected_for
FROM ({{traced claim_rows}})
WHERE NOT dropped AND NOT {{is_valid}}
