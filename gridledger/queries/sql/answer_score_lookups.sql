SELECT *, games = 0 AS is_new
FROM (
    SELECT DISTINCT lookup_id, home_score, away_score,
           (SELECT count(*) FROM games g WHERE g.home_score = l.home_score AND g.away_score = l.away_score) AS games
    FROM score_lookups l
)
