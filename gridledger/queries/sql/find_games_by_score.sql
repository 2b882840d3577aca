WITH $named_games
SELECT game_id, season_year, home_team, home_score, away_score, away_team,
       season_year || ': ' || home_team || ' 20 - 17 ' || away_team AS line
FROM named_games WHERE home_score = 20 AND away_score = 17
