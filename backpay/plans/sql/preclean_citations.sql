SELECT row_id,
    {{cell 'Employer'}} AS employer,
    {{cell 'DBA'}} AS dba,
    {{strip without_state}} AS city,
    {{cell 'Date Issued'}} AS date_issued,
    {{cell 'Violation Description'}} AS violation_description,
    {{cell 'Total Assessed'}} AS total_assessed,
    {{cell 'Paid In Full'}} AS paid_in_full,
    if({{cell 'Appeal Filed'}} ILIKE '%yes%', 'Yes', {{cell 'Appeal Filed'}}) AS appeal_filed,
    if(cells[list_position(header, 'With Specific Intent')] = 'N/A', NULL,
        coalesce({{cell 'With Specific Intent'}}, 'No')) AS specific_intent
FROM (
    SELECT *, regexp_replace({{cell 'City, State'}}, ',{{space}}[A-Z][A-Z]$', '') AS without_state
    FROM {{below_header 0}}
)
WHERE state_name = 'Massachusetts'
    AND employer IS NOT NULL AND paid_in_full IS DISTINCT FROM 'Vacated'
