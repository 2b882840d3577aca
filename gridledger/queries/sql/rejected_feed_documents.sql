WITH $feed
SELECT payload_id, calendar_year, http_status, if(http_status = 200, 'unreadable', 'failed') AS state
FROM documents WHERE NOT usable
