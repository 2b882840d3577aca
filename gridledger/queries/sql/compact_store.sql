SELECT game_id, season_id, home_team_id, away_team_id, home_score, away_score, game_date, week_number, round_name
FROM games
