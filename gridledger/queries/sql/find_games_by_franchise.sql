WITH $team_franchises,
chosen AS (
    (SELECT franchise FROM team_franchises ORDER BY team_id LIMIT 1)
    UNION
    (SELECT franchise FROM team_franchises GROUP BY franchise ORDER BY count(*) DESC, min(team_id) LIMIT 1)
)
SELECT c.franchise, game_id, season_year, round_name, h.franchise AS home_franchise, a.franchise AS away_franchise,
       home_score, away_score,
       CASE WHEN h.franchise = c.franchise AND home_score > away_score THEN 1
            WHEN a.franchise = c.franchise AND away_score > home_score THEN 1 ELSE 0 END AS win
FROM games
JOIN seasons USING (season_id)
JOIN team_franchises h ON h.team_id = home_team_id
JOIN team_franchises a ON a.team_id = away_team_id
JOIN chosen c ON c.franchise IN (h.franchise, a.franchise)
