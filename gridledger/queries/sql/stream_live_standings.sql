WITH $polls,
counted AS (
    SELECT season_year, coalesce(h.new_name, home_team) AS home, coalesce(a.new_name, away_team) AS away,
           home_score, away_score
    FROM finals LEFT JOIN team_aliases h ON h.old_name = home_team LEFT JOIN team_aliases a ON a.old_name = away_team
    WHERE season_year IS NOT NULL AND home <> away
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY polled_at DESC, poll_id DESC) = 1
),
sides AS (
    SELECT season_year, home AS franchise, home_score AS own, away_score AS other FROM counted
    UNION ALL SELECT season_year, away, away_score, home_score FROM counted
)
SELECT season_year, franchise, count(*) FILTER (own > other) AS wins, count(*) FILTER (own < other) AS losses,
       count(*) FILTER (own = other) AS ties, sum(own)::BIGINT AS points_for, sum(other)::BIGINT AS points_against
FROM sides GROUP BY ALL
