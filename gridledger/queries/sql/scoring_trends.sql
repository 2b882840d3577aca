WITH $scored_games
SELECT coalesce(season_year::TEXT, 'All') AS season, coalesce(round_name, 'All') AS round_name, count(*) AS games,
       count(*) FILTER (home_score > away_score) AS home_wins, count(*) FILTER (home_score < away_score) AS away_wins,
       count(*) FILTER (home_score = away_score) AS ties, avg((home_score > away_score)::INT) AS home_win_rate,
       avg(home_score::BIGINT + away_score) AS mean_points, avg(home_score::BIGINT - away_score) AS mean_margin
FROM scored_games g
GROUP BY CUBE (g.season_year, g.round_name)
HAVING count(*) > 0
