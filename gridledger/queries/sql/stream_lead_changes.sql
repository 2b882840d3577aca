WITH $polls,
compared AS (
    SELECT event_id, home_score::BIGINT - away_score AS margin,
           [home_score, away_score] <> lag([home_score, away_score]) OVER game AS score_changed,
           nullif(sign(margin), 0) <> lag(nullif(sign(margin), 0) IGNORE NULLS) OVER game AS lead_changed
    FROM polls WHERE home_score IS NOT NULL AND away_score IS NOT NULL
    WINDOW game AS (PARTITION BY event_id ORDER BY polled_at, poll_id)
)
SELECT event_id, count(*) AS polls, count(*) FILTER (score_changed) AS score_changes,
       count(*) FILTER (lead_changed) AS lead_changes,
       max(greatest(margin, 0)) AS biggest_home_lead, max(greatest(-margin, 0)) AS biggest_away_lead
FROM compared GROUP BY event_id
