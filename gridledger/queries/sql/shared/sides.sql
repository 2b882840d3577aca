$team_franchises,
franchise_games AS (
    SELECT g.*, season_year, season_type, h.franchise AS home, a.franchise AS away,
           row_number() OVER (
               ORDER BY season_year, season_type = 'post-season', week_number NULLS LAST, game_id) AS game_no
    FROM games g
    JOIN seasons USING (season_id)
    JOIN team_franchises h ON h.team_id = home_team_id
    JOIN team_franchises a ON a.team_id = away_team_id
),
sides AS (
    SELECT *, home AS franchise, away AS opponent, true AS at_home, home_score AS own, away_score AS other,
           CASE WHEN home_score > away_score OR (home = away AND away_score > home_score) THEN 1 ELSE 0 END AS win
    FROM franchise_games
    UNION ALL
    SELECT *, away, home, false, away_score, home_score, CASE WHEN away_score > home_score THEN 1 ELSE 0 END
    FROM franchise_games WHERE home <> away
),
contested AS (
    SELECT *, own::BIGINT - other AS margin FROM sides WHERE home <> away AND own IS NOT NULL AND other IS NOT NULL
)
