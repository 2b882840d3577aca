polls AS (
    SELECT DISTINCT poll_id, event_id, polled_at, arrived_at, season_year, season_type, week_number, completed,
           competitors[1].team_name AS home_team, competitors[2].team_name AS away_team,
           try_cast(regexp_extract(competitors[1].score, '^ *[+-]?[0-9]+ *$') AS INT) AS home_score,
           try_cast(regexp_extract(competitors[2].score, '^ *[+-]?[0-9]+ *$') AS INT) AS away_score
    FROM score_polls
),
finals AS (
    SELECT * FROM polls
    WHERE completed AND season_type IN ('regular-season', 'post-season')
      AND home_score IS NOT NULL AND away_score IS NOT NULL
)
