WITH $loadable_records
SELECT * EXCLUDE (fetched_at, payload_id, event_index) FROM loadable_records
