WITH $team_franchises,
appearances AS (SELECT game_id, home_team_id AS team_id FROM games UNION SELECT game_id, away_team_id FROM games)
SELECT team_id, team_name, franchise, min(season_year) AS first_season, max(season_year) AS last_season,
       count(game_id) AS games,
       count(*) FILTER ((team_id = home_team_id AND home_score > away_score)
                        OR (team_id = away_team_id AND away_score > home_score)) AS wins,
       wins / nullif(count(game_id), 0) AS win_rate
FROM (FROM team_franchises QUALIFY count(*) OVER (PARTITION BY franchise) > 1)
LEFT JOIN appearances USING (team_id) LEFT JOIN games USING (game_id) LEFT JOIN seasons USING (season_id)
GROUP BY team_id, team_name, franchise
