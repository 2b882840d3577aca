WITH $sides
SELECT franchise, game_id, count(*) OVER earlier AS games_before,
       coalesce(sum(win) OVER earlier, 0)::BIGINT AS wins_before,
       coalesce(sum(win) OVER recent, 0)::INT AS recent_wins, avg(margin) OVER recent AS recent_margin
FROM contested
WINDOW earlier AS (PARTITION BY franchise ORDER BY game_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       recent AS (PARTITION BY franchise ORDER BY game_no ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
