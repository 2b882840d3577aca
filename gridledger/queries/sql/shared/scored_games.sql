scored_games AS (
    SELECT *, row_number() OVER (
               ORDER BY season_year, season_type = 'post-season', week_number NULLS LAST, game_id) AS game_no
    FROM games JOIN seasons USING (season_id)
    WHERE home_score IS NOT NULL AND away_score IS NOT NULL
)
