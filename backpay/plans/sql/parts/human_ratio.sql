CASE WHEN $1 >= 1 THEN round_even($1, 0)::HUGEINT::VARCHAR
     WHEN $1 >= 0 THEN ['0', '1/10', '1/5', '3/10', '2/5', '1/2', '3/5', '7/10', '4/5', '9/10', '1']
        [round_even($1 * 10, 0)::INTEGER + 1]
END AS $1_text
