WITH RECURSIVE mentions AS (
    SELECT case_uuid, {{name_key employer_name}} AS a, {{name_key employer_dba_name}} AS b
    FROM violations
), links AS (
    SELECT a, b FROM mentions UNION SELECT b, a FROM mentions
), members(name, group_name) USING KEY (name) AS (
    SELECT DISTINCT a, a FROM links WHERE a IS NOT NULL
    UNION ALL
    SELECT b, min(changed.group_name)
    FROM members changed
    JOIN links ON a = changed.name
    JOIN recurring.members known ON known.name = b AND changed.group_name < known.group_name
    GROUP BY b
), totals AS (
    SELECT group_name, count(DISTINCT name) AS group_size, count(DISTINCT case_uuid) AS group_cases
    FROM members JOIN (SELECT case_uuid, unnest([a, b]) AS name FROM mentions) USING (name)
    GROUP BY group_name
)
SELECT name, group_name, group_size, group_cases FROM members JOIN totals USING (group_name)
