nullif(lower(trim(regexp_replace($1, '{{space}}+', ' ', 'g'), ' ')), '')
