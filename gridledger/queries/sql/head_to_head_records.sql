WITH $sides
SELECT franchise AS franchise_a, opponent AS franchise_b, count(*) AS games, sum(win)::BIGINT AS a_wins,
       count(*) FILTER (margin < 0) AS b_wins, count(*) FILTER (margin = 0) AS ties,
       sum(own)::BIGINT AS a_points, sum(other)::BIGINT AS b_points,
       min(season_year) AS first_season, arg_max(game_id, game_no) AS last_game_id
FROM contested WHERE franchise < opponent GROUP BY ALL
