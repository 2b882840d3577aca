WITH $polls
SELECT event_id, poll_id, polled_at, home_team, away_team, home_score, away_score, completed,
       count(*) OVER (PARTITION BY event_id) AS polls
FROM polls
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY polled_at DESC, poll_id DESC) = 1
