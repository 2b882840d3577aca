WITH $merged_games
SELECT *, CASE WHEN game_id NOT IN (SELECT game_id FROM games) THEN 'inserted'
               WHEN game_id IN (SELECT game_id FROM (FROM merged_games EXCEPT FROM games)) THEN 'updated'
               ELSE 'unchanged' END AS outcome
FROM merged_games
