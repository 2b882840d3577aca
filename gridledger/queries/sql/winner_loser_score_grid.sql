WITH $scored_games,
results AS (SELECT *, greatest(home_score, away_score) AS high_score, least(home_score, away_score) AS low_score
            FROM scored_games),
cells AS (
    SELECT high::INT AS high_score, low::INT AS low_score FROM range(101) h(high) JOIN range(101) l(low) ON low <= high
    UNION SELECT high_score, low_score FROM results
)
SELECT high_score, low_score, count(game_id) AS games, count(*) FILTER (home_score > away_score) AS home_wins,
       min(season_year) AS first_season, max(season_year) AS last_season
FROM cells LEFT JOIN results USING (high_score, low_score)
GROUP BY ALL
