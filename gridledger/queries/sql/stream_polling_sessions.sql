WITH $polls,
marked AS (
    SELECT *, epoch_us(polled_at) - epoch_us(lag(polled_at) OVER (PARTITION BY event_id ORDER BY polled_at)) AS pause
    FROM polls
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 3600e6) OVER (PARTITION BY event_id ORDER BY polled_at) AS session_no FROM marked
)
SELECT event_id, min(polled_at) AS session_start, max(polled_at) AS session_end, count(*) AS polls,
       count(*) FILTER (epoch_us(arrived_at) - epoch_us(polled_at) > 60e6) AS late_polls
FROM numbered GROUP BY event_id, session_no
