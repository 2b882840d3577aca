WITH $checked_bundles
SELECT record_id, bundle_id, season_missing, home_missing, away_missing
FROM checked_games WHERE season_missing OR home_missing OR away_missing
