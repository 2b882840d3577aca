WITH $feed
SELECT event_key, payload_id, home_team, away_team, home_score, away_score,
       count(*) OVER event AS versions,
       count(DISTINCT [home_score, away_score]) OVER event > 1 AS score_revised
FROM feed_events
WHERE event_key IS NOT NULL
WINDOW event AS (PARTITION BY event_key)
QUALIFY row_number() OVER (event ORDER BY fetched_at DESC, payload_id DESC, event_index DESC) = 1
