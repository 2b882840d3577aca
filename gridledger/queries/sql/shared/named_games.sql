named_games AS (
    SELECT g.*, season_year, season_type, season_type = 'post-season' AS is_post,
           h.team_name AS home_team, a.team_name AS away_team
    FROM games g
    JOIN seasons USING (season_id)
    JOIN teams h ON h.team_id = home_team_id
    JOIN teams a ON a.team_id = away_team_id
)
