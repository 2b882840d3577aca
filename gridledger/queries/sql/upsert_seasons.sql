WITH $typed_bundles
SELECT season_year, season_type, season_id AS stored_season_id, season_id IS NULL AS is_new
FROM (SELECT season_year, season_type FROM seasons
      UNION SELECT year, season_type FROM typed_seasons WHERE year IS NOT NULL AND NOT bad_type)
LEFT JOIN seasons USING (season_year, season_type)
