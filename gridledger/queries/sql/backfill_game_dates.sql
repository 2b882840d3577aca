WITH $feed,
$named_games,
event_days AS (
    SELECT records.*, try_strptime(e ->> '$.date', '%Y-%m-%dT%H:%MZ') AS minute
    FROM records JOIN raw_events USING (payload_id, event_index)
    WHERE strftime(minute, '%Y-%m-%dT%H:%MZ') = (e ->> '$.date')
),
undated AS (
    SELECT game_id, game_date, count(DISTINCT minute::DATE) AS feed_days, min(minute::DATE) AS day
    FROM named_games g
    LEFT JOIN event_days e
      ON g.season_year = e.season_year AND g.season_type = e.season_type
     AND g.week_number IS NOT DISTINCT FROM e.week_number AND g.home_team = e.home_team AND g.away_team = e.away_team
    WHERE game_date IS NULL OR game_date = TIMESTAMPTZ '1970-01-01 00:00:00+00'
    GROUP BY ALL
)
SELECT game_id, feed_days,
       CASE feed_days WHEN 0 THEN 'unmatched' WHEN 1 THEN 'filled' ELSE 'ambiguous' END AS outcome,
       CASE feed_days WHEN 1 THEN day::TIMESTAMP AT TIME ZONE 'UTC' ELSE game_date END AS game_date
FROM undated
