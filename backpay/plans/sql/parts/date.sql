[parsed FOR parsed IN [
    CASE
        WHEN t SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_strptime(t, '%Y-%m-%d')
        WHEN t SIMILAR TO '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d'
            THEN try_strptime(replace(t, 'T', ' '), '%Y-%m-%d %H:%M:%S')
        WHEN t SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(t, '%m/%d/%Y')
        WHEN t SIMILAR TO '\d\d?/\d\d?/\d{4} \d\d?:\d\d' THEN try_strptime(t, '%m/%d/%Y %H:%M')
        WHEN t SIMILAR TO '\d\d?/\d\d?/\d\d' THEN try_strptime(t, '%m/%d/%y')
        WHEN t SIMILAR TO '\d\d?-[A-Za-z]{3}-\d{4}' THEN try_strptime(t, '%d-%b-%Y')
        WHEN t SIMILAR TO '[A-Za-z]+ \d\d?, \d{4}' THEN try_strptime(t, ['%B %d, %Y', '%b %d, %Y'])
        WHEN t SIMILAR TO '\d{8}' THEN try_strptime(t, '%Y%m%d')
    END FOR t IN [{{strip $1}}]
] IF year(parsed) BETWEEN 1678 AND 2261][1]
