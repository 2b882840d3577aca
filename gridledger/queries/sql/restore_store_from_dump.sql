WITH checked_teams AS (SELECT *, if(team_id IS NULL OR team_name IS NULL, 'not_null', NULL) AS fault FROM dump_teams),
judged_teams AS (
    SELECT *, coalesce(fault, if(EXISTS (
        FROM checked_teams e
        WHERE e.fault IS NULL AND e.row_id < t.row_id AND (e.team_id = t.team_id OR e.team_name = t.team_name)
    ), 'unique', 'kept')) AS outcome
    FROM checked_teams t
),
checked_seasons AS (
    SELECT *, CASE WHEN season_id IS NULL OR season_year IS NULL OR season_type IS NULL THEN 'not_null'
                   WHEN season_type NOT IN ('regular-season', 'post-season') THEN 'domain' END AS fault
    FROM dump_seasons
),
judged_seasons AS (
    SELECT *, coalesce(fault, if(EXISTS (
        FROM checked_seasons e
        WHERE e.fault IS NULL AND e.row_id < s.row_id
          AND (e.season_id = s.season_id OR (e.season_year = s.season_year AND e.season_type = s.season_type))
    ), 'unique', 'kept')) AS outcome
    FROM checked_seasons s
),
checked_games AS (
    SELECT *, CASE
        WHEN game_id IS NULL OR season_id IS NULL OR home_team_id IS NULL OR away_team_id IS NULL OR round_name IS NULL
            THEN 'not_null'
        WHEN round_name NOT IN (
            'Regular Season', 'Wild Card Round', 'Divisional Round', 'Championship Round', 'Super Bowl', 'Pro Bowl'
        ) THEN 'domain'
        WHEN season_id NOT IN (SELECT season_id FROM judged_seasons WHERE outcome = 'kept')
          OR home_team_id NOT IN (SELECT team_id FROM judged_teams WHERE outcome = 'kept')
          OR away_team_id NOT IN (SELECT team_id FROM judged_teams WHERE outcome = 'kept') THEN 'reference'
    END AS fault
    FROM dump_games
)
SELECT 'games' AS table_name, row_id,
       coalesce(fault, if(row_number() OVER (PARTITION BY fault, game_id ORDER BY row_id) > 1, 'unique', 'kept'))
           AS outcome
FROM checked_games
UNION ALL SELECT 'teams', row_id, outcome FROM judged_teams
UNION ALL SELECT 'seasons', row_id, outcome FROM judged_seasons
