WITH records AS (
    SELECT row_id, 'Massachusetts' AS state_name, employer, dba, city, paid_in_full,
        date_issued AS raw_opened, total_assessed AS raw_assessed,
        violation_description AS raw_category
    FROM ({{preclean_citations}})
)
{{canonical_records row_id, piece}}
