SELECT date_trunc('hour', asked_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, count(*) AS lookups,
       count(DISTINCT (home_score, away_score)) AS scorelines, count(*) FILTER (happened IS NULL) AS never_happened
FROM (SELECT DISTINCT * FROM score_lookups)
LEFT JOIN (SELECT DISTINCT home_score, away_score, true AS happened FROM games) USING (home_score, away_score)
GROUP BY ALL
