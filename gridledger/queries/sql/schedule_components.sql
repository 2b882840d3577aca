WITH RECURSIVE links AS (
    SELECT home_team_id AS a, away_team_id AS b FROM games UNION SELECT away_team_id, home_team_id FROM games
),
labels(team_id, group_id) USING KEY (team_id) AS (
    SELECT team_id, team_id FROM teams
    UNION ALL
    SELECT b, min(changed.group_id)
    FROM labels changed JOIN links ON a = changed.team_id JOIN recurring.labels known ON known.team_id = b
    WHERE changed.group_id < known.group_id
    GROUP BY b
)
SELECT team_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
