WITH $typed_bundles,
broken AS (
    SELECT bundle_id, 'bad_year' AS rule, record_id FROM typed_games WHERE bad_year
    UNION ALL SELECT bundle_id, 'bad_score', record_id FROM typed_games WHERE bad_score
    UNION ALL SELECT bundle_id, 'bad_week', record_id FROM typed_games WHERE bad_week
    UNION ALL SELECT bundle_id, 'bad_date', record_id FROM typed_games WHERE bad_date
    UNION ALL SELECT bundle_id, 'bad_round', record_id FROM typed_games WHERE bad_round
    UNION ALL SELECT bundle_id, 'null_listed_name', NULL FROM bundle_teams WHERE team_name IS NULL
    UNION ALL SELECT bundle_id, 'bad_listed_year', NULL FROM typed_seasons WHERE year IS NULL
    UNION ALL SELECT bundle_id, 'bad_listed_type', NULL FROM typed_seasons WHERE bad_type
)
SELECT bundle_id, rule, count(*) AS bad_rows, min(record_id) AS first_record_id FROM broken GROUP BY ALL
