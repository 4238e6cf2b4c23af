SELECT *,
    CASE WHEN award_am >= 0 THEN award_am WHEN paid > 0 THEN paid ELSE claimed END
        AS overall_case_amount
FROM (SELECT file_date, {{no_nan claimed}}, {{no_nan award_am}}, {{no_nan paid}} FROM amount_ledger)
