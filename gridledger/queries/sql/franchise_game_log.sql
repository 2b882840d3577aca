WITH $sides
SELECT franchise, game_id, season_year, round_name, opponent, at_home, own AS points_for, other AS points_against, win,
       avg(win) OVER (PARTITION BY franchise, season_year) AS win_percentage
FROM sides
