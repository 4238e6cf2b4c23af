SELECT *, {{human_ratio income_weeks}}, {{human_ratio rent_months}},
    {{human_ratio mortgage_months}}, {{human_ratio grocery_weeks}}
FROM (
    SELECT state_name, agency_name, statute_name, median_amount,
        median_amount / nullif(median_weekly_income, 0) AS income_weeks,
        median_amount / nullif(fair_market_rent_3br, 0) AS rent_months,
        median_amount / nullif(median_monthly_mortgage, 0) AS mortgage_months,
        median_amount / nullif(low_cost_plan_grocery_estimate, 0) AS grocery_weeks
    FROM ({{report_totals}})
    LEFT JOIN (
        FROM ({{build_state_characteristics}})
        QUALIFY line_no = min(line_no) OVER (PARTITION BY state_name)
    ) USING (state_name)
)
