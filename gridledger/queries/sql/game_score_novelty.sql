WITH $scored_games,
repeats AS (
    SELECT *, row_number() OVER scoreline AS occurrence_no, lag(game_id) OVER scoreline AS previous_game_id,
           season_year - lag(season_year) OVER scoreline AS years_since
    FROM scored_games
    WINDOW scoreline AS (PARTITION BY home_score, away_score ORDER BY game_no)
)
SELECT game_id, home_score, away_score, occurrence_no, occurrence_no = 1 AS is_first, previous_game_id, years_since,
       count(*) FILTER (occurrence_no = 1) OVER (ORDER BY game_no) AS scorelines_so_far
FROM repeats
