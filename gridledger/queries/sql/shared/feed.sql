documents AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS usable
    FROM scoreboards
),
landed AS (SELECT DISTINCT calendar_year AS year FROM documents WHERE usable),
event_lists AS (SELECT *, json_extract(CASE WHEN usable THEN body END, '$.events[*]') AS events FROM documents),
raw_events AS (
    SELECT payload_id, calendar_year, fetched_at, unnest(events) AS e,
           (generate_subscripts(events, 1) - 1)::INT AS event_index
    FROM event_lists
),
feed_events AS (
    SELECT payload_id, calendar_year, fetched_at, event_index, e ->> '$.id' AS event_key,
           try_cast(regexp_extract(e ->> '$.season.year', '^ *[+-]?[0-9]+ *$') AS INT) AS season_year,
           e ->> '$.season.slug' AS season_type,
           try_cast(regexp_extract(e ->> '$.week.number', '^ *[+-]?[0-9]+ *$') AS INT) AS week_number,
           e ->> '$.competitions[0].competitors[0].team.displayName' AS home_team,
           e ->> '$.competitions[0].competitors[1].team.displayName' AS away_team,
           e ->> '$.competitions[0].competitors[0].score' AS home_score,
           e ->> '$.competitions[0].competitors[1].score' AS away_score,
           [lower(n ->> 'headline') FOR n IN json_extract(e, '$.competitions[0].notes[*]')
            IF (n ->> 'type') = 'event'
               AND regexp_matches(lower(n ->> 'headline'), 'super bowl|conference championship')][-1] AS headline
    FROM raw_events
),
labelled_events AS (
    SELECT *, CASE WHEN season_type = 'post-season' THEN week_number END AS playoff_week,
           CASE WHEN playoff_week = if(season_year >= 2009, 4, 5) THEN 'Pro Bowl'
                WHEN playoff_week IN (4, 5) OR headline LIKE '%super bowl%' THEN 'Super Bowl'
                WHEN headline IS NOT NULL THEN 'Conference Championship'
                WHEN playoff_week = 1 THEN 'Wild Card Round'
                WHEN playoff_week = 2 THEN 'Divisional Round'
                WHEN playoff_week = 3 THEN 'Championship Round'
                ELSE 'Regular Season' END AS round_type,
           coalesce(home_team, 'None') || ' ' || coalesce(home_score, 'None') || ' - '
               || coalesce(away_score, 'None') || ' ' || coalesce(away_team, 'None') AS line
    FROM feed_events
    WHERE season_type IN ('regular-season', 'post-season') AND calendar_year::BIGINT - season_year IN (0, 1)
),
season_events AS (
    SELECT * FROM labelled_events WHERE season_year BETWEEN 1946 AND 2024 AND season_year IN (SELECT year FROM landed)
),
records AS (SELECT * FROM season_events WHERE round_type <> 'Pro Bowl'),
playoff_buckets(round_no, round_name) AS (
    VALUES (1, 'Wild Card Round'), (2, 'Divisional Round'), (3, 'Championship Round'), (4, 'Super Bowl'), (5, 'Pro Bowl')
)
