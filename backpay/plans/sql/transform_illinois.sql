WITH records AS (
    SELECT row_id, state_name,
        cells[1] AS raw_opened,
        cells[2] AS employer,
        cells[3] AS raw_status,
        cells[4] AS raw_claimed
    FROM {{below_header 0}}
    WHERE state_name = 'Illinois'
)
{{canonical_records row_id}}
