WITH checks AS (
    SELECT check_name, unnest(column_names) AS column_name FROM (VALUES
        ('type', ['date_opened', 'date_paid', 'date_closed', 'amount_claimed', 'amount_assessed', 'amount_paid']),
        ('not_null', ['case_uuid', 'violation_uuid', 'state_name']),
        ('domain', ['state_name', 'violation_category', 'case_status']),
        ('open_paid', ['amount_paid'])
    ) listed(check_name, column_names)
)
SELECT check_name, column_name, coalesce(sum(report.n_rows), 0)::BIGINT AS n_rows,
    (SELECT count(*) FROM state_outputs) AS n_checked
FROM checks LEFT JOIN ({{validation_report}}) report USING (check_name, column_name)
GROUP BY check_name, column_name
