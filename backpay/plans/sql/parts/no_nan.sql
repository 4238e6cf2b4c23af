(CASE WHEN NOT isnan($1) THEN $1 END) AS $1
