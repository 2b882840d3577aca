WITH $named_games
SELECT home_score, away_score,
       row_number() OVER (
           scoreline ORDER BY season_year DESC, is_post DESC, week_number DESC NULLS FIRST, game_id DESC)::INT AS place,
       game_id, count(*) OVER scoreline AS total_matches,
       season_year || ': ' || home_team || ' ' || home_score || ' - ' || away_score || ' ' || away_team AS line
FROM named_games SEMI JOIN score_lookups USING (home_score, away_score)
WINDOW scoreline AS (PARTITION BY home_score, away_score)
QUALIFY place <= 10
