WITH $scored_games,
gaps AS (
    SELECT *, season_year - lag(season_year) OVER (PARTITION BY home_score, away_score ORDER BY game_no) AS gap
    FROM scored_games
)
SELECT home_score, away_score, count(*) AS games,
       arg_min(game_id, game_no) AS first_game_id, arg_min(season_year, game_no) AS first_season,
       arg_max(game_id, game_no) AS last_game_id, arg_max(season_year, game_no) AS last_season,
       count(DISTINCT season_year)::INT AS seasons_seen, nullif(max(gap), 0) AS longest_gap
FROM gaps GROUP BY ALL
