WITH $team_franchises
SELECT franchise, row_number() OVER (ORDER BY min(team_id)) AS menu_no, min(team_id) AS first_team_id,
       arg_min(team_name, team_id) AS shown_name, list(team_name ORDER BY team_id) AS stored_names
FROM team_franchises GROUP BY franchise
