WITH cells AS (
    FROM (SELECT *, case_status = 'open' AS is_open FROM ({{state_lines}}))
    UNPIVOT INCLUDE NULLS (v FOR column_name IN ({{canonical_columns}}))
), failures AS (
    SELECT 'not_null' AS check_name, column_name, '' AS bad_value, row_id FROM cells
    WHERE v IS NULL AND column_name IN ('case_uuid', 'violation_uuid', 'state_name')
    UNION ALL
    SELECT 'type', column_name, v, row_id FROM cells
    WHERE v IS NOT NULL AND (column_name LIKE 'date%' AND {{date v}} IS NULL
        OR column_name LIKE 'amount%' AND {{plain_number v}} IS NULL)
    UNION ALL
    SELECT 'domain', column_name, v, row_id FROM cells
    WHERE column_name = 'state_name' AND v NOT IN {{state_names}}
        OR column_name = 'violation_category' AND v NOT IN {{category_names}}
        OR column_name = 'case_status' AND v NOT IN {{status_names}}
    UNION ALL
    SELECT 'unique', column_name, v, row_id FROM cells
    WHERE column_name = 'violation_uuid' QUALIFY count(v) OVER (PARTITION BY v) > 1
    UNION ALL
    SELECT 'open_paid', column_name, v, row_id FROM cells
    WHERE column_name = 'amount_paid' AND is_open AND {{plain_number v}} <> 0
)
FROM failures
