WITH $checked_bundles,
bundles AS (SELECT bundle_id FROM bundle_games UNION SELECT bundle_id FROM bundle_teams
            UNION SELECT bundle_id FROM bundle_seasons),
outcomes AS (
    SELECT bundle_id, if(bundle_id IN (FROM failed_bundles), 'rolled_back', 'committed') AS status,
           (SELECT count(*) FROM bundle_games g WHERE g.bundle_id = b.bundle_id) AS games_read,
           (SELECT count(*) FROM loaded_games g WHERE g.bundle_id = b.bundle_id) AS games_loaded
    FROM bundles b
)
SELECT *, if(status = 'committed', games_read - games_loaded, 0) AS games_skipped FROM outcomes
