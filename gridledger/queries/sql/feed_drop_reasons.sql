WITH $feed
SELECT payload_id, event_index, season_year,
       CASE WHEN season_year IS NULL THEN 'no_season'
            WHEN season_year NOT BETWEEN 1946 AND 2024 THEN 'year_out_of_range'
            WHEN calendar_year::BIGINT - season_year NOT IN (0, 1) THEN 'outside_window'
            WHEN season_year NOT IN (SELECT year FROM landed) THEN 'season_not_landed'
            WHEN season_type IN ('regular-season', 'post-season') THEN 'pro_bowl'
            ELSE 'season_type' END AS reason
FROM feed_events ANTI JOIN records USING (payload_id, event_index)
