WITH $feed
SELECT year AS season_year, round_no, round_name,
       coalesce(list(line ORDER BY calendar_year, payload_id, event_index) FILTER (line IS NOT NULL), []) AS results
FROM landed
JOIN playoff_buckets ON year BETWEEN 1946 AND 2024
LEFT JOIN season_events ON season_year = year AND playoff_week = if(year >= 2009 AND round_no > 3, 9 - round_no, round_no)
GROUP BY year, round_no, round_name
