{{plain_number translate($1, '$,', '')}}
