SELECT state_name,
    count(DISTINCT row_id) AS n_records,
    count(*) AS n_pieces,
    count(*) FILTER (dropped) AS n_dropped,
    count(*) FILTER (NOT dropped AND NOT {{is_valid}}) AS n_rejected,
    count(*) FILTER (NOT dropped AND {{is_valid}}) AS n_kept,
    count(*) FILTER (NOT dropped AND inverted) AS n_inverted_dates,
    count(*) FILTER (NOT dropped AND future AND NOT inverted) AS n_future_dates,
    count(*) FILTER (NOT dropped AND negative) AS n_negative_amounts
FROM ({{traced claim_rows}})
GROUP BY state_name
