WITH $checked_bundles
SELECT record_id, bundle_id, year AS season_year, season_type, home_team, away_team, home_points AS home_score,
       away_points AS away_score, midnight AS game_date, week AS week_number, round_type AS round_name
FROM loaded_games
