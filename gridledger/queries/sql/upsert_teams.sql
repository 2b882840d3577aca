SELECT team_name, team_id AS stored_team_id, team_id IS NULL AS is_new
FROM (SELECT team_name FROM teams UNION SELECT team_name FROM bundle_teams WHERE team_name IS NOT NULL)
LEFT JOIN teams USING (team_name)
