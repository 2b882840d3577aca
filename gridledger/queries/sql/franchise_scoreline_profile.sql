WITH $sides,
scored AS (
    SELECT *, game_no = min(game_no) OVER (PARTITION BY home_score, away_score) AS first_ever,
           count(*) OVER (PARTITION BY franchise, own, other) AS alike
    FROM sides WHERE own IS NOT NULL AND other IS NOT NULL
)
SELECT franchise, count(*) AS games, count(DISTINCT (own, other)) AS distinct_results,
       first(own ORDER BY alike DESC, own, other) AS usual_for,
       first(other ORDER BY alike DESC, own, other) AS usual_against,
       max(alike) AS usual_games, count(*) FILTER (first_ever) AS first_ever_games
FROM scored GROUP BY franchise
