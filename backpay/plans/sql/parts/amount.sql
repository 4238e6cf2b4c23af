coalesce(
    {{plain_number $1}},
    [CASE WHEN len(numbers) = list_count(numbers) THEN list_min(numbers) END FOR numbers IN [[
        try_cast(
            nullif(regexp_extract(replace(rtrim(token, 'km'), ',', ''), '^(\d+\.?\d*|\.\d+)$'), '')
            || CASE right(token, 1) WHEN 'k' THEN 'e3' WHEN 'm' THEN 'e6' ELSE '' END AS DOUBLE)
        FOR token IN regexp_extract_all($1, '(?:^|\$|{{space}})([0-9,.]+[km]?)', 1)
    ]]][1])
