SELECT *, unnest(items) AS item, (unnest(range(len(items))))::INTEGER AS piece
FROM (
    SELECT *,
        CASE WHEN state_name IN ('Massachusetts', 'New York') AND {{blank raw_category}} IS NOT NULL
             THEN [{{strip part}} FOR part IN string_split(raw_category, ',')]
             ELSE [{{blank raw_category}}] END AS items
    FROM $1
)
