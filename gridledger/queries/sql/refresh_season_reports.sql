WITH $feed,
fetches AS (SELECT calendar_year, fetched_at < TIMESTAMPTZ '2026-03-16 00:00:00+00' AS early FROM documents WHERE usable)
SELECT year AS season_year,
       EXISTS (FROM fetches f WHERE NOT early AND f.calendar_year IN (year, year + 1)) AS rewritten,
       CASE WHEN year IN (SELECT calendar_year FROM fetches WHERE early)
            THEN count(*) FILTER (fetched_at < TIMESTAMPTZ '2026-03-16 00:00:00+00'
                                  AND (season_type = 'regular-season' OR playoff_week BETWEEN 1 AND 5)) END AS lines_before,
       count(*) FILTER (season_type = 'regular-season') AS regular_lines,
       count(*) FILTER (playoff_week BETWEEN 1 AND 5) AS playoff_lines
FROM landed LEFT JOIN season_events ON season_year = year
WHERE year BETWEEN 1946 AND 2024
GROUP BY year
