WITH $sides,
regular_wins AS (SELECT franchise, season_year FROM contested WHERE win = 1 AND round_name = 'Regular Season')
SELECT game_id, season_year, franchise AS winner, opponent AS loser, own AS winner_score, other AS loser_score,
       row_number() OVER titles AS title_no, season_year - lag(season_year) OVER titles AS years_since_title,
       (SELECT count(*) FROM regular_wins r
        WHERE r.franchise = c.franchise AND r.season_year = c.season_year) AS winner_regular_wins,
       (SELECT count(*) FROM regular_wins r
        WHERE r.franchise = c.opponent AND r.season_year = c.season_year) AS loser_regular_wins
FROM contested c WHERE win = 1 AND round_name = 'Super Bowl'
WINDOW titles AS (PARTITION BY franchise ORDER BY season_year, game_id)
