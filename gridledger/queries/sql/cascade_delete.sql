WITH kept_teams AS (SELECT team_id FROM teams ANTI JOIN removals USING (team_id)),
kept_seasons AS (SELECT season_id FROM seasons ANTI JOIN removals USING (season_id))
SELECT 'games' AS table_name, game_id AS row_id FROM games
WHERE season_id IN (FROM kept_seasons) AND home_team_id IN (FROM kept_teams) AND away_team_id IN (FROM kept_teams)
UNION ALL SELECT 'teams', team_id FROM kept_teams
UNION ALL SELECT 'seasons', season_id FROM kept_seasons
