{{case_table}}
