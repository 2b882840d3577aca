WITH $named_games
SELECT season_year::TEXT AS season_year, season_type, home_team, away_team, home_score::TEXT AS home_score,
       away_score::TEXT AS away_score, coalesce(week_number::TEXT, 'Unknown Week') AS week_number,
       round_name AS round_type, strftime(game_date AT TIME ZONE 'UTC', '%Y-%m-%d') AS game_date
FROM named_games
