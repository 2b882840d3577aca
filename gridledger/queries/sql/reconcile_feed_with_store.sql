WITH $feed,
$named_games,
results AS (
    SELECT season_year, season_type, week_number, home_team, away_team,
           try_cast(regexp_extract(home_score, '^ *[+-]?[0-9]+ *$') AS INT) AS home_score,
           try_cast(regexp_extract(away_score, '^ *[+-]?[0-9]+ *$') AS INT) AS away_score,
           count(*) AS feed_records
    FROM records WHERE home_team IS NOT NULL AND away_team IS NOT NULL
    GROUP BY ALL
)
SELECT r.* EXCLUDE (feed_records), if(count(game_id) = 0, 'absent', 'score_differs') AS finding,
       min(game_id) AS stored_game_id, feed_records
FROM results r
LEFT JOIN named_games g
  ON g.season_year = r.season_year AND g.season_type = r.season_type AND g.home_team = r.home_team
 AND g.away_team = r.away_team AND g.week_number IS NOT DISTINCT FROM r.week_number
GROUP BY ALL
HAVING count(game_id) FILTER (g.home_score IS NOT DISTINCT FROM r.home_score
                              AND g.away_score IS NOT DISTINCT FROM r.away_score) = 0
