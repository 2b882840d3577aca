SELECT game_id, min(game_id) OVER alike AS kept_game_id, count(*) OVER alike AS copies
FROM games
WINDOW alike AS (
    PARTITION BY season_id, home_team_id, away_team_id, home_score, away_score, game_date, week_number, round_name)
QUALIFY game_id > kept_game_id
