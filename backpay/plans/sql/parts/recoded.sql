SELECT p.*,
    CASE WHEN c.raw_label IS NULL THEN item ELSE c.canonical END AS violation_category,
    CASE WHEN s.raw_label IS NULL THEN {{blank raw_status}} ELSE s.canonical END AS case_status,
    coalesce(violation_category = 'drop' OR case_status = 'drop', false) AS dropped
FROM ({{pieces $1}}) p
LEFT JOIN (FROM ({{latest_maps}}) WHERE column_name = 'violation_category') c
    ON c.state_name = p.state_name AND c.raw_label = item
LEFT JOIN (FROM ({{latest_maps}}) WHERE column_name = 'case_status') s
    ON s.state_name = p.state_name AND s.raw_label = {{blank raw_status}}
