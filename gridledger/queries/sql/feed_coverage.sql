WITH $feed,
years AS (SELECT range::INT AS calendar_year FROM range(1946, 2026) UNION SELECT calendar_year FROM scoreboards)
SELECT calendar_year,
       count(payload_id) AS documents,
       count(*) FILTER (http_status <> 200) AS failed,
       count(*) FILTER (http_status = 200 AND NOT usable) AS unreadable,
       count(*) FILTER (usable) AS usable,
       coalesce(sum(len(events)), 0)::BIGINT AS events,
       count(*) FILTER (len(events) >= 1000) AS full_documents,
       CASE WHEN calendar_year NOT BETWEEN 1946 AND 2024 THEN NULL
            WHEN calendar_year NOT IN (SELECT year FROM landed) THEN 'missing'
            WHEN calendar_year + 1 NOT IN (SELECT year FROM landed) THEN 'partial'
            ELSE 'complete' END AS season_state
FROM years LEFT JOIN event_lists USING (calendar_year)
GROUP BY calendar_year
