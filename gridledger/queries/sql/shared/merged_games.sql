edits AS (
    SELECT * EXCLUDE (stage_id, changed_at) FROM staged_games
    WHERE game_id IS NOT NULL
      AND season_id IN (SELECT season_id FROM seasons)
      AND home_team_id IN (SELECT team_id FROM teams) AND away_team_id IN (SELECT team_id FROM teams)
      AND round_name IN ('Regular Season', 'Wild Card Round', 'Divisional Round',
                         'Championship Round', 'Super Bowl', 'Pro Bowl')
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY changed_at DESC, stage_id DESC) = 1
),
merged_games AS (SELECT * FROM games ANTI JOIN edits USING (game_id) UNION ALL BY NAME SELECT * FROM edits)
