WITH $polls
SELECT home_score, away_score, poll_id, event_id, polled_at, home_team, away_team,
       count(DISTINCT event_id) OVER scoreline AS events
FROM finals ANTI JOIN games USING (home_score, away_score)
WINDOW scoreline AS (PARTITION BY home_score, away_score)
QUALIFY row_number() OVER (scoreline ORDER BY polled_at, poll_id) = 1
