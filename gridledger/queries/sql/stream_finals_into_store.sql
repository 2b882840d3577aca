WITH $polls,
labelled AS (
    SELECT *, CASE if(season_type = 'post-season', week_number, NULL)
                  WHEN 1 THEN 'Wild Card Round' WHEN 2 THEN 'Divisional Round' WHEN 3 THEN 'Championship Round'
                  WHEN 4 THEN if(season_year >= 2009, 'Pro Bowl', 'Super Bowl')
                  WHEN 5 THEN if(season_year >= 2009, 'Super Bowl', 'Pro Bowl')
                  ELSE 'Regular Season' END AS round_name
    FROM finals
)
SELECT event_id, season_year, season_type, week_number, home_team, away_team, home_score, away_score, round_name
FROM labelled
WHERE season_year IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL AND round_name <> 'Pro Bowl'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY polled_at DESC, poll_id DESC) = 1
