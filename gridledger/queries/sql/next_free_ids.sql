SELECT 'games' AS table_name, greatest(max(game_id), 0) + 1 AS next_id FROM games
UNION ALL
SELECT 'teams', greatest(max(team_id), 0) + 1 FROM teams
UNION ALL
SELECT 'seasons', greatest(max(season_id), 0) + 1 FROM seasons
