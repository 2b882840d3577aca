WITH RECURSIVE $sides,
playoffs AS (
    SELECT game_id, season_year,
           list_position(['Wild Card Round', 'Divisional Round', 'Championship Round', 'Super Bowl'], round_name)
               AS round_no,
           if(home_score > away_score, home, away) AS winner, if(home_score > away_score, away, home) AS loser
    FROM franchise_games
    WHERE season_type = 'post-season' AND round_no > 0 AND home_score <> away_score AND home <> away
    QUALIFY game_id = min(game_id) OVER (
        PARTITION BY season_id, home_team_id, away_team_id, home_score, away_score, game_date, week_number, round_name)
),
linked AS (
    SELECT *,
           (SELECT n.game_id FROM playoffs n
            WHERE n.season_year = g.season_year AND n.round_no > g.round_no AND g.winner IN (n.winner, n.loser)
            ORDER BY n.round_no, n.game_id LIMIT 1) AS next_game_id,
           EXISTS (FROM playoffs n
                   WHERE n.season_year = g.season_year AND n.round_no > g.round_no AND g.loser IN (n.winner, n.loser))
               AS loser_plays_on
    FROM playoffs g
),
trails(game_id, reached) AS (
    SELECT game_id, game_id FROM linked
    UNION ALL
    SELECT t.game_id, next_game_id FROM trails t JOIN linked l ON l.game_id = reached WHERE next_game_id IS NOT NULL
)
SELECT g.game_id, g.season_year, g.round_no, g.winner, g.loser, g.next_game_id, f.game_id AS final_game_id,
       count(*) OVER (PARTITION BY f.game_id) AS bracket_games, if(f.round_no = 4, f.winner, NULL) AS champion,
       g.loser_plays_on
FROM linked g
JOIN trails USING (game_id)
JOIN linked f ON f.game_id = reached AND f.next_game_id IS NULL
