try_cast(regexp_extract({{strip $1}}, '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE)
