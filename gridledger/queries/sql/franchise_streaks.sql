WITH $sides,
outcomes AS (
    SELECT *, CASE sign(margin) WHEN 1 THEN 'W' WHEN -1 THEN 'L' ELSE 'T' END AS outcome,
           sign(margin) IS DISTINCT FROM lag(sign(margin)) OVER (PARTITION BY franchise ORDER BY game_no) AS turns
    FROM contested
),
runs AS (
    SELECT franchise, outcome, run, count(*) AS length,
           arg_min(game_id, game_no) AS first_id, arg_max(game_id, game_no) AS last_id
    FROM (SELECT *, sum(turns::INT) OVER (PARTITION BY franchise ORDER BY game_no) AS run FROM outcomes)
    GROUP BY ALL
)
SELECT franchise, coalesce(max(length) FILTER (outcome = 'W'), 0) AS longest_wins,
       first(first_id ORDER BY length DESC, run) FILTER (outcome = 'W') AS win_start_game_id,
       first(last_id ORDER BY length DESC, run) FILTER (outcome = 'W') AS win_end_game_id,
       coalesce(max(length) FILTER (outcome = 'L'), 0) AS longest_losses,
       last(outcome ORDER BY run) AS current_outcome, last(length ORDER BY run) AS current_length
FROM runs GROUP BY franchise
