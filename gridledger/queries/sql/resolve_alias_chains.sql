WITH RECURSIVE renames AS (SELECT * FROM team_aliases WHERE old_name <> new_name),
walks AS (
    SELECT team_id, team_name AS name, [team_name] AS path FROM teams
    UNION ALL
    SELECT team_id, new_name, list_append(path, new_name) FROM walks JOIN renames ON old_name = name
    WHERE NOT list_contains(path, new_name)
)
SELECT team_id, team_name, name AS current_name, (len(path) - 1)::INT AS hops, name IS NULL AS in_loop
FROM teams LEFT JOIN (FROM walks WHERE name NOT IN (SELECT old_name FROM renames)) USING (team_id)
