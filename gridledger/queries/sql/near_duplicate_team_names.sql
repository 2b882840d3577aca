WITH played AS (
    SELECT team_id, count(*) AS games
    FROM (SELECT game_id, home_team_id AS team_id FROM games UNION SELECT game_id, away_team_id FROM games)
    GROUP BY team_id
),
names AS (
    SELECT team_id, team_name, lower(team_name) AS text, coalesce(games, 0) AS games
    FROM teams LEFT JOIN played USING (team_id)
),
shortened AS (
    SELECT team_id, text, place, text[:place - 1] || text[place + 1:] AS rest
    FROM (SELECT *, unnest(generate_series(1, length(text))) AS place FROM names)
),
pairs AS (
    SELECT least(a.team_id, b.team_id) AS team_id_a, greatest(a.team_id, b.team_id) AS team_id_b
    FROM shortened a JOIN names b ON a.rest = b.text
    UNION
    SELECT a.team_id, b.team_id FROM shortened a JOIN shortened b USING (place, rest)
    WHERE a.text <> b.text AND a.team_id < b.team_id
)
SELECT team_id_a, team_id_b, a.team_name AS name_a, b.team_name AS name_b, a.games AS games_a, b.games AS games_b
FROM pairs JOIN names a ON a.team_id = team_id_a JOIN names b ON b.team_id = team_id_b
