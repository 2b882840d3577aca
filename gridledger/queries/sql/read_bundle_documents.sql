SELECT bundle_id, (row_number() OVER (PARTITION BY bundle_id ORDER BY record_id) - 1)::INT AS game_no,
       * EXCLUDE (bundle_id, record_id),
       (SELECT count(*) FROM bundle_teams t WHERE t.bundle_id = g.bundle_id)::INT AS listed_teams,
       (SELECT count(*) FROM bundle_seasons s WHERE s.bundle_id = g.bundle_id)::INT AS listed_seasons
FROM bundle_games g
