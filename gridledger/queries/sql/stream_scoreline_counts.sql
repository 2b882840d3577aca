SELECT home_score, away_score, count(*) AS games, max(game_id) AS last_game_id
FROM games WHERE home_score IS NOT NULL AND away_score IS NOT NULL GROUP BY ALL
