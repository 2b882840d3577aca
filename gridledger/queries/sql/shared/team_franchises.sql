team_franchises AS (
    SELECT team_id, team_name, coalesce(new_name, team_name) AS franchise
    FROM teams LEFT JOIN team_aliases ON old_name = team_name
)
