$typed_bundles,
checked_games AS (
    SELECT *,
           NOT EXISTS (FROM seasons s WHERE s.season_year = g.year AND s.season_type = g.season_type)
           AND NOT EXISTS (FROM typed_seasons s WHERE s.bundle_id = g.bundle_id AND s.year = g.year
                                                  AND s.season_type = g.season_type) AS season_missing,
           NOT EXISTS (FROM teams WHERE team_name = home_team)
           AND NOT EXISTS (FROM bundle_teams t WHERE t.bundle_id = g.bundle_id AND team_name = home_team) AS home_missing,
           NOT EXISTS (FROM teams WHERE team_name = away_team)
           AND NOT EXISTS (FROM bundle_teams t WHERE t.bundle_id = g.bundle_id AND team_name = away_team) AS away_missing
    FROM typed_games g
),
resolved_games AS (SELECT * FROM checked_games WHERE NOT (season_missing OR home_missing OR away_missing)),
failed_bundles AS (
    SELECT bundle_id FROM bundle_teams WHERE team_name IS NULL
    UNION SELECT bundle_id FROM typed_seasons WHERE year IS NULL OR bad_type
    UNION SELECT bundle_id FROM typed_games WHERE bad_year
    UNION SELECT bundle_id FROM resolved_games WHERE bad_score OR bad_week OR bad_date OR bad_round
),
loaded_games AS (SELECT * FROM resolved_games ANTI JOIN failed_bundles USING (bundle_id))
