WITH $feed
SELECT season_year, 'Regular Season' AS section, coalesce(week_number::VARCHAR, 'Unknown Week') AS bucket,
       dense_rank() OVER (PARTITION BY season_year ORDER BY week_number NULLS LAST)::INT AS bucket_no,
       row_number() OVER (PARTITION BY season_year, week_number ORDER BY calendar_year, payload_id, event_index) AS line_no,
       line
FROM season_events
WHERE season_type = 'regular-season' AND season_year BETWEEN 2022 AND 2024
UNION ALL
SELECT year, 'Playoffs', round_name, round_no,
       if(line IS NULL, 0, row_number() OVER (PARTITION BY year, round_no ORDER BY calendar_year, payload_id, event_index)),
       line
FROM landed
JOIN playoff_buckets ON year BETWEEN 2022 AND 2024
LEFT JOIN season_events ON season_year = year AND playoff_week = round_no
