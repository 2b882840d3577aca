WITH $named_games
SELECT game_id, season_year, season_type, home_team, away_team, home_score, away_score, game_date, week_number, round_name
FROM named_games
