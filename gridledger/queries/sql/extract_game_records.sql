WITH $feed
SELECT payload_id, event_index, season_year, season_type, home_team, away_team, home_score, away_score,
       week_number, round_type
FROM records
