SELECT payload_id, calendar_year, fetched_at, http_status
FROM scoreboards
