(SELECT *, coalesce(case_decided_in_favor_of_claimant, false) AS won FROM ({{case_table}}))
