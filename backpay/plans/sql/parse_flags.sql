SELECT row_id, {{flag paid_in_full}} AS flag FROM claim_rows
