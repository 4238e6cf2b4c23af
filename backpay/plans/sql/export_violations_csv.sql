SELECT row_id, {{blank COLUMNS('uuid|name|city|category|status')}}, COLUMNS('date_|amount_')
FROM ({{clean_violations}})
