SELECT file_id, file_path, state_name,
    nullif(regexp_extract(lower(file_path), '\.(xlsx|csv|csv\.gz|html|pdf)$', 1), '') AS file_format,
    coalesce(
        nullif(regexp_extract(file_path, '(?:^|/)(folders|amounts|dates|employers|ledger)[^/]*$', 1), ''), 'claims'
    ) AS file_kind,
    octet_length(file_bytes) AS file_size, sha256(file_bytes) AS file_digest
FROM raw_files LEFT JOIN (SELECT unnest(list_value{{state_names}}) AS state_name)
    ON starts_with(file_path, replace(lower(state_name), ' ', '_') || '/')
