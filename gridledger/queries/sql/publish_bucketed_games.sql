SELECT game_id, season_year, season_type, home.team_name AS home_team, away.team_name AS away_team,
       home_score, away_score
FROM games
LEFT JOIN seasons USING (season_id)
LEFT JOIN teams AS home ON home.team_id = home_team_id
LEFT JOIN teams AS away ON away.team_id = away_team_id
