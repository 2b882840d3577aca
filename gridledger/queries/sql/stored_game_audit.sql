WITH $sides
SELECT * FROM (
    SELECT game_id, unnest([
               CASE WHEN home_score IS NULL OR away_score IS NULL THEN 'missing_score' END,
               CASE WHEN least(home_score, away_score) < 0 THEN 'negative_score' END,
               CASE WHEN home_score = 0 AND away_score = 0 THEN 'scoreless' END,
               CASE WHEN season_type = 'regular-season' AND round_name <> 'Regular Season'
                    THEN 'playoff_round_in_regular_season' END,
               CASE WHEN season_type = 'post-season' AND round_name = 'Regular Season'
                    THEN 'regular_round_in_post_season' END,
               CASE WHEN home = away THEN 'plays_itself' END]) AS finding,
           season_year
    FROM franchise_games
) WHERE finding IS NOT NULL
