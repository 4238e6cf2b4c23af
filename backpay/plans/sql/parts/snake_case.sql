lower(trim(regexp_replace({{blank $1}}, '[^A-Za-z0-9]+', '_', 'g'), '_'))
