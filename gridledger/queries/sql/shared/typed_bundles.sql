typed_games AS (
    SELECT *,
           try_cast(regexp_extract(season_year, '^ *[+-]?[0-9]+ *$') AS INT) AS year,
           try_cast(regexp_extract(home_score, '^ *[+-]?[0-9]+ *$') AS INT) AS home_points,
           try_cast(regexp_extract(away_score, '^ *[+-]?[0-9]+ *$') AS INT) AS away_points,
           try_cast(regexp_extract(week_number, '^ *[+-]?[0-9]+ *$') AS INT) AS week,
           try_strptime(regexp_extract(coalesce(game_date, '1970-01-01'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$'),
                        '%Y-%m-%d') AT TIME ZONE 'UTC' AS midnight,
           season_year IS NOT NULL AND year IS NULL AS bad_year,
           (home_score IS NOT NULL AND home_points IS NULL) OR (away_score IS NOT NULL AND away_points IS NULL) AS bad_score,
           coalesce(week_number <> 'Unknown Week', false) AND week IS NULL AS bad_week,
           midnight IS NULL AS bad_date,
           coalesce(round_type, '') NOT IN ('Regular Season', 'Wild Card Round', 'Divisional Round',
                                            'Championship Round', 'Super Bowl', 'Pro Bowl') AS bad_round
    FROM bundle_games
),
typed_seasons AS (
    SELECT *, try_cast(regexp_extract(season_year, '^ *[+-]?[0-9]+ *$') AS INT) AS year,
           coalesce(season_type, '') NOT IN ('regular-season', 'post-season') AS bad_type
    FROM bundle_seasons
)
