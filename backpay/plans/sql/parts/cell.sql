{{blank cells[list_position(header, $1)]}}
