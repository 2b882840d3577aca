WITH $sides
SELECT franchise, season_year, count(*) AS games, sum(win)::BIGINT AS wins, avg(win) AS win_percentage,
       (sum(win) FILTER (round_name = 'Regular Season'))::BIGINT AS regular_wins
FROM sides GROUP BY ALL
