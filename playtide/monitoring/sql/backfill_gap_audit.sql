-- uses: tracked_games_load, stage_ingestion_log
WITH facts AS (
    SELECT steam_app_id,
           (SELECT count(*) FROM backfill_readings b WHERE b.steam_app_id = g.steam_app_id)
               AS landed_rows,
           (SELECT {'time': logged_at, 'status': status} FROM stage_ingestion_log l
            WHERE l.steam_app_id = g.steam_app_id AND source = 'steam_backfill'
              AND stage = 'backfill_player_counts'
            ORDER BY logged_at DESC, log_id DESC LIMIT 1) AS logged,
           (SELECT max(rows_affected) FROM stage_ingestion_log l
            WHERE l.steam_app_id = g.steam_app_id AND source = 'steam_backfill'
              AND stage = 'backfill_player_counts' AND status = 'success') AS most_loaded
    FROM tracked_games_load g WHERE is_active
)
SELECT steam_app_id, landed_rows, logged.time AS last_logged_at, logged.status AS last_status,
       CASE WHEN landed_rows > 0 THEN 'loaded'
            WHEN logged IS NULL THEN 'never_tried'
            WHEN most_loaded = 0 THEN 'loaded_empty'
            WHEN logged.status = 'no_coverage' THEN 'not_in_data_set'
            ELSE 'rows_missing' END AS finding
FROM facts
