WITH RECURSIVE $sides,
entries AS (
    SELECT season_year, franchise,
           first(franchise) OVER (PARTITION BY season_year ORDER BY sum(win) DESC, franchise) AS leader
    FROM contested GROUP BY season_year, franchise
),
wins AS MATERIALIZED (SELECT DISTINCT season_year, franchise, opponent FROM contested WHERE win = 1),
chains(season_year, franchise, chain_length) USING KEY (season_year, franchise) AS (
    SELECT season_year, franchise, 0 FROM entries WHERE franchise = leader
    UNION ALL
    SELECT DISTINCT w.season_year, w.opponent, c.chain_length + 1
    FROM chains c JOIN wins w USING (season_year, franchise)
    ANTI JOIN recurring.chains known ON known.season_year = w.season_year AND known.franchise = w.opponent
)
SELECT season_year, franchise, leader, chain_length FROM entries LEFT JOIN chains USING (season_year, franchise)
