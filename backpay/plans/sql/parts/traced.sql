WITH parsed AS (
    SELECT *,
        {{date raw_opened}} AS opened, {{date raw_paid_date}} AS paid_on, {{date raw_closed}} AS closed,
        {{amount raw_claimed}} AS claimed, {{amount raw_assessed}} AS assessed,
        CASE WHEN state_name NOT IN ('Massachusetts', 'Nebraska') THEN {{amount raw_paid}}
             WHEN {{flag paid_in_full}} THEN {{amount raw_assessed}} ELSE 0 END AS paid
    FROM ({{recoded $1}})
), flagged AS (
    SELECT *,
        coalesce(paid_on < opened OR closed < opened, false) AS inverted,
        coalesce(greatest(opened, paid_on, closed) > TIMESTAMP '2023-01-01', false) AS future,
        coalesce(claimed < 0 OR assessed < 0 OR paid < 0, false) AS negative
    FROM parsed
)
SELECT *,
    {{blank employer}} AS employer_name,
    {{blank dba}} AS employer_dba_name,
    {{blank city}} AS employer_city,
    if(inverted OR future, NULL, opened) AS date_opened,
    if(inverted OR future, NULL, paid_on) AS date_paid,
    if(inverted OR future, NULL, closed) AS date_closed,
    if(negative, NULL, claimed) AS amount_claimed,
    if(negative, NULL, assessed) AS amount_assessed,
    if(negative, NULL, paid) AS amount_paid
FROM flagged
