regexp_extract_all({{ascii_lower coalesce(text, '')}}, '[^\x20\x09-\x0D]+')
