WITH $typed_bundles
SELECT record_id, year AS season_year, season_type, home_team, away_team, home_points AS home_score,
       away_points AS away_score, midnight AS game_date, week AS week_number,
       if(round_type = 'Conference Championship', 'Championship Round', round_type) AS round_name
FROM typed_games
WHERE year IS NOT NULL AND season_type IN ('regular-season', 'post-season')
  AND home_team IS NOT NULL AND away_team IS NOT NULL AND NOT (bad_score OR bad_week OR bad_date)
  AND (NOT bad_round OR round_type = 'Conference Championship')
