WITH $feed,
names AS (
    SELECT payload_id, event_index, home_team AS name FROM records
    UNION SELECT payload_id, event_index, away_team FROM records
)
SELECT 'teams' AS collection, name AS entry, count(*) AS records FROM names WHERE name IS NOT NULL GROUP BY name
UNION ALL
SELECT 'seasons', season_year || ' ' || season_type, count(*) FROM records GROUP BY season_year, season_type
