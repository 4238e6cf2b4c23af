SELECT row_id, written_at, {{blank COLUMNS(* EXCLUDE (row_id, file_name, written_at))}}
FROM state_outputs
