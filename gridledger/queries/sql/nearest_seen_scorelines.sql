WITH $scored_games,
seen AS (SELECT home_score AS nearest_home, away_score AS nearest_away, count(*) AS nearest_games
         FROM scored_games GROUP BY ALL),
unseen AS (
    SELECT home_score, away_score, count(DISTINCT lookup_id) AS lookups
    FROM score_lookups ANTI JOIN games USING (home_score, away_score) GROUP BY ALL
)
SELECT home_score, away_score, lookups, nearest_home, nearest_away,
       abs(home_score::BIGINT - nearest_home) + abs(away_score::BIGINT - nearest_away) AS distance, nearest_games
FROM unseen LEFT JOIN seen ON true
QUALIFY row_number() OVER (
    PARTITION BY home_score, away_score ORDER BY distance, nearest_games DESC, nearest_home, nearest_away) = 1
