regexp_extract_all({{ascii_lower coalesce(text, '')}}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')
