WITH facts AS (
    SELECT state_name, map(list(field_name), list(field_value)) AS fact
    FROM (FROM state_facts QUALIFY line_no = min(line_no) OVER (PARTITION BY state_name, field_name))
    GROUP BY state_name
)
SELECT line_no, state_name,
    {{currency_number fair_market_rent_0br}} AS fair_market_rent_0br,
    {{currency_number fair_market_rent_1br}} AS fair_market_rent_1br,
    {{currency_number fair_market_rent_2br}} AS fair_market_rent_2br,
    {{currency_number fair_market_rent_3br}} AS fair_market_rent_3br,
    {{currency_number fair_market_rent_4br}} AS fair_market_rent_4br,
    {{currency_number est_population}} AS est_population,
    {{currency_number fact['median_monthly_mortgage']}} AS median_monthly_mortgage,
    {{currency_number fact['median_income']}} AS median_income,
    {{currency_number fact['median_weekly_income']}} AS median_weekly_income,
    {{blank fact['agency_name']}} AS agency_name,
    {{blank fact['statute_name']}} AS statute_name,
    {{currency_number fact['grocery_millions']}} AS grocery_millions,
    {{currency_number fact['grocery_total']}} AS grocery_total,
    {{currency_number fact['population']}} AS population,
    {{currency_number fact['grocery_per_capita']}} AS grocery_per_capita,
    {{currency_number fact['grocery_weekly']}} AS grocery_weekly,
    {{currency_number fact['grocery_two_adults']}} AS grocery_two_adults,
    {{currency_number fact['low_cost_plan_grocery_estimate']}} AS low_cost_plan_grocery_estimate
FROM state_rents LEFT JOIN facts USING (state_name)
