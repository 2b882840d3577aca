WITH $typed_bundles,
$named_games
SELECT min(record_id) AS record_id, year AS season_year, season_type, week AS week_number, home_team, away_team,
       home_points AS home_score, away_points AS away_score, count(*) AS copies
FROM typed_games r
WHERE year IS NOT NULL AND season_type IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
  AND NOT (bad_score OR bad_week)
  AND NOT EXISTS (
      FROM named_games g
      WHERE g.season_year = r.year AND g.season_type = r.season_type AND g.home_team = r.home_team
        AND g.away_team = r.away_team AND g.week_number IS NOT DISTINCT FROM r.week
        AND g.home_score IS NOT DISTINCT FROM r.home_points AND g.away_score IS NOT DISTINCT FROM r.away_points)
GROUP BY ALL
