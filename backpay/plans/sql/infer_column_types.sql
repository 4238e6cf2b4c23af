WITH cells AS (
    SELECT state_name, column_name, {{blank cell}} AS v
    FROM claim_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        employer, dba, city, raw_category, raw_status, raw_opened, raw_paid_date, raw_closed,
        raw_claimed, raw_assessed, raw_paid, paid_in_full))
)
SELECT state_name, column_name,
    count(v) AS n_filled,
    count({{flag v}}) AS n_boolean,
    count({{currency_number v}}) AS n_number,
    count({{date v}}) AS n_date,
    CASE n_filled WHEN 0 THEN 'empty' WHEN n_boolean THEN 'boolean' WHEN n_number THEN 'number'
        WHEN n_date THEN 'date' ELSE 'text' END AS inferred_type
FROM cells
GROUP BY state_name, column_name
