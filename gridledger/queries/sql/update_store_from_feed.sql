WITH $loadable_records,
$named_games,
offered AS (
    SELECT *, to_json((season_year, season_type, week_number, home_team, away_team))::VARCHAR AS fixture
    FROM loadable_records
    QUALIFY row_number() OVER (PARTITION BY fixture ORDER BY fetched_at DESC, payload_id DESC, event_index DESC) = 1
),
kept AS (
    SELECT *, to_json((season_year, season_type, week_number, home_team, away_team))::VARCHAR AS fixture
    FROM named_games
)
SELECT (SELECT coalesce(max(game_id), 0) FROM games) + row_number() OVER (ORDER BY payload_id, event_index) AS game_id,
       season_year, season_type, week_number, home_team, away_team, home_score, away_score, round_name,
       'inserted' AS outcome
FROM offered WHERE fixture NOT IN (SELECT fixture FROM kept)
UNION ALL
SELECT k.game_id, k.season_year, k.season_type, k.week_number, k.home_team, k.away_team, o.home_score, o.away_score,
       k.round_name, 'corrected'
FROM kept k JOIN offered o USING (fixture)
WHERE o.home_score IS NOT NULL AND o.away_score IS NOT NULL
  AND NOT EXISTS (
      FROM kept e WHERE e.fixture = o.fixture AND e.home_score = o.home_score AND e.away_score = o.away_score
  )
