WITH $scored_games,
debuts AS (SELECT min(season_year) AS debut FROM scored_games GROUP BY home_score, away_score),
years AS (
    SELECT season_year, count(game_id) AS games,
           count(DISTINCT (home_score, away_score)) FILTER (game_id IS NOT NULL) AS scorelines,
           (SELECT count(*) FROM debuts WHERE debut = season_year) AS new_scorelines,
           (SELECT count(*) FROM debuts WHERE debut <= season_year) AS total_scorelines
    FROM (SELECT DISTINCT season_year FROM seasons) LEFT JOIN scored_games USING (season_year)
    GROUP BY season_year
)
SELECT *, new_scorelines / nullif(games, 0) AS new_share FROM years
