WITH $feed
SELECT season_year, if(round_type = 'Pro Bowl', 'dropped', round_type) AS extract_round,
       coalesce(round_name, 'dropped') AS report_bucket, count(*) AS events
FROM season_events LEFT JOIN playoff_buckets ON round_no = week_number
WHERE season_type = 'post-season' AND extract_round <> report_bucket
GROUP BY ALL
