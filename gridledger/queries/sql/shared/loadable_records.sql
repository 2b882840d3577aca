$feed,
typed AS (
    SELECT *, try_cast(regexp_extract(home_score, '^ *[+-]?[0-9]+ *$') AS INT) AS home_points,
           try_cast(regexp_extract(away_score, '^ *[+-]?[0-9]+ *$') AS INT) AS away_points
    FROM records
),
loadable_records AS (
    SELECT season_year, season_type, home_team, away_team, home_points AS home_score, away_points AS away_score,
           TIMESTAMPTZ '1970-01-01 00:00:00+00' AS game_date, week_number,
           if(round_type = 'Conference Championship', 'Championship Round', round_type) AS round_name,
           fetched_at, payload_id, event_index
    FROM typed t
    WHERE home_team IS NOT NULL AND away_team IS NOT NULL
      AND (t.home_score IS NULL) = (home_points IS NULL) AND (t.away_score IS NULL) = (away_points IS NULL)
)
