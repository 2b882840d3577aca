WITH $sides,
regular AS (SELECT * FROM contested WHERE round_name = 'Regular Season'),
rates AS (SELECT season_year, franchise AS opponent, avg(win) AS rate FROM regular GROUP BY ALL)
SELECT season_year, franchise, sum(win)::BIGINT AS wins, count(*) FILTER (margin < 0) AS losses,
       count(*) FILTER (margin = 0) AS ties, sum(own)::BIGINT AS points_for, sum(other)::BIGINT AS points_against,
       rank() OVER (PARTITION BY season_year ORDER BY sum(win) DESC, sum(margin) DESC) AS place,
       avg(rate) AS opponent_win_rate
FROM regular JOIN rates USING (season_year, opponent)
GROUP BY season_year, franchise
