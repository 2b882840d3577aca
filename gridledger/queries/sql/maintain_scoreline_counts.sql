WITH $merged_games,
versions AS (
    SELECT home_score, away_score, false AS merged FROM games
    UNION ALL SELECT home_score, away_score, true FROM merged_games
)
SELECT home_score, away_score, count(*) FILTER (NOT merged) AS games_before, count(*) FILTER (merged) AS games_after,
       CASE WHEN games_before = 0 THEN 'appeared' WHEN games_after = 0 THEN 'vanished'
            WHEN games_before = games_after THEN 'same' ELSE 'changed' END AS movement
FROM versions WHERE home_score IS NOT NULL AND away_score IS NOT NULL
GROUP BY home_score, away_score
