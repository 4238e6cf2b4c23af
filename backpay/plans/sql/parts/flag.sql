(CASE WHEN lower({{strip $1}}) IN ('y', 'yes', 't', 'true', 'on', '1') THEN true
      WHEN lower({{strip $1}}) IN ('n', 'no', 'f', 'false', 'off', '0', '') THEN false END)
