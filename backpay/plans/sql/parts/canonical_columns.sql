case_uuid, violation_uuid, {{content_columns}}
