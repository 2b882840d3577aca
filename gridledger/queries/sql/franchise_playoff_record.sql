WITH $sides,
marked AS (
    SELECT *, round_name IN ('Wild Card Round', 'Divisional Round', 'Championship Round', 'Super Bowl') AS playoff
    FROM sides
),
years AS (
    SELECT franchise, bool_or(playoff) AS made_it,
           sum(bool_or(playoff)::INT) OVER (PARTITION BY franchise ORDER BY season_year) AS spell
    FROM marked GROUP BY franchise, season_year
),
droughts AS (SELECT franchise, count(*) FILTER (NOT made_it) AS length FROM years GROUP BY franchise, spell)
SELECT franchise, count(*) FILTER (playoff) AS playoff_games, count(*) FILTER (playoff AND win = 1) AS playoff_wins,
       count(*) FILTER (win = 1 AND round_name = 'Wild Card Round') AS wild_card_wins,
       count(*) FILTER (win = 1 AND round_name = 'Divisional Round') AS divisional_wins,
       count(*) FILTER (win = 1 AND round_name = 'Championship Round') AS championship_wins,
       count(*) FILTER (win = 1 AND round_name = 'Super Bowl') AS super_bowl_wins,
       max(season_year) FILTER (playoff) AS last_playoff_year,
       (SELECT max(length) FROM droughts d WHERE d.franchise = m.franchise)::INT AS longest_drought
FROM marked m GROUP BY franchise
