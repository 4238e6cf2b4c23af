regexp_replace($1, '^{{space}}+|{{space}}+$', '', 'g')
