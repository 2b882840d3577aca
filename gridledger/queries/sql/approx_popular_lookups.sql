SELECT home_score, away_score, count(DISTINCT lookup_id) AS lookups,
       (SELECT count(DISTINCT lookup_id) FROM score_lookups) AS total_lookups
FROM score_lookups
GROUP BY home_score, away_score
HAVING lookups >= 0.002 * (SELECT count(DISTINCT lookup_id) FROM score_lookups)
