SELECT * REPLACE ({{no_nan amount_claimed}}, {{no_nan amount_assessed}}, {{no_nan amount_paid}})
FROM violations
