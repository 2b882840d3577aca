WITH $scored_games
SELECT row_number() OVER (ORDER BY count(*) DESC, home_score, away_score)::INT AS place, home_score, away_score,
       count(*) AS games, home_score || ' - ' || away_score || ': ' || count(*) || ' occurrences' AS line
FROM scored_games
GROUP BY home_score, away_score
QUALIFY place <= 5
