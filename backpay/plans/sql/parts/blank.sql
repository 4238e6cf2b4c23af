(CASE WHEN $1 NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan') THEN $1 END)
