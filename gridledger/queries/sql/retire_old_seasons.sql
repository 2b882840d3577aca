SELECT season_year, season_type, count(*) AS games
FROM games JOIN seasons USING (season_id)
WHERE season_year >= 1970
GROUP BY season_id, season_year, season_type
