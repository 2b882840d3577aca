WITH cells AS (
    SELECT stage_id, unnest(['game_id', 'season_id', 'home_team_id', 'away_team_id', 'round_name']) AS column_name,
           unnest([game_id::TEXT, season_id::TEXT, home_team_id::TEXT, away_team_id::TEXT, round_name]) AS bad_value
    FROM staged_games
),
checked AS (
    SELECT stage_id,
           CASE WHEN bad_value IS NULL THEN 'not_null'
                WHEN column_name = 'game_id' AND count(*) OVER (PARTITION BY column_name, bad_value) > 1 THEN 'unique'
                WHEN column_name = 'round_name'
                     AND bad_value NOT IN ('Regular Season', 'Wild Card Round', 'Divisional Round',
                                           'Championship Round', 'Super Bowl', 'Pro Bowl') THEN 'domain'
                WHEN column_name = 'season_id' AND bad_value NOT IN (SELECT season_id::TEXT FROM seasons) THEN 'reference'
                WHEN column_name LIKE '%team_id' AND bad_value NOT IN (SELECT team_id::TEXT FROM teams) THEN 'reference'
           END AS rule,
           column_name, bad_value
    FROM cells
)
SELECT * FROM checked WHERE rule IS NOT NULL
