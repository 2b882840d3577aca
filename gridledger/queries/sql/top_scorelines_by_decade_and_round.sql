WITH $scored_games,
counts AS (
    SELECT (floor(season_year / 10) * 10)::INT AS decade, round_name, home_score, away_score, count(*) AS games
    FROM scored_games GROUP BY ALL
)
SELECT decade, round_name, row_number() OVER (period ORDER BY games DESC, home_score, away_score)::INT AS place,
       home_score, away_score, games, games / sum(games) OVER period AS share
FROM counts
WINDOW period AS (PARTITION BY decade, round_name)
QUALIFY place <= 5
