WITH $sides,
best AS (
    SELECT franchise, season_year AS best_season, sum(win)::BIGINT AS best_season_wins
    FROM sides WHERE round_name = 'Regular Season'
    GROUP BY franchise, season_year
    QUALIFY row_number() OVER (PARTITION BY franchise ORDER BY sum(win) DESC, season_year) = 1
)
SELECT franchise, count(*) AS games_played, sum(win)::BIGINT AS total_wins, best_season, best_season_wins,
       count(*) FILTER (bowl) AS super_bowl_appearances,
       coalesce(string_agg(season_year::TEXT, ', ' ORDER BY season_year) FILTER (bowl), '') AS appearance_years,
       count(*) FILTER (bowl AND win = 1) AS super_bowl_wins,
       coalesce(string_agg(season_year::TEXT, ', ' ORDER BY season_year) FILTER (bowl AND win = 1), '') AS win_years
FROM (SELECT *, round_name = 'Super Bowl' AS bowl FROM sides) LEFT JOIN best USING (franchise)
GROUP BY franchise, best_season, best_season_wins
