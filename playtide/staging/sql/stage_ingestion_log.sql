SELECT run_id AS log_id, run_timestamp AS logged_at, run_timestamp::DATE AS logged_date_utc,
       source, stage, component,
       try_cast(regexp_extract(trim(game_id), '^[+-]?\d+$') AS BIGINT) AS steam_app_id,
       status, status = 'success' AS is_success,
       status IN ('failed', 'failure', 'error') AS is_failure,
       http_status, error_message, rows_affected
FROM ingestion_log
LEFT JOIN (VALUES ('steam', 'raw', 'hourly_player_counts'),
                  ('itad', 'price_history', 'prices'),
                  ('steam_appdetails', 'ingestion', 'app_details'),
                  ('steam_reviews', 'fetch_reviews', 'reviews'),
                  ('steamcharts', 'extract_monthly', 'steamcharts_monthly'))
    monitored(source, stage, component) USING (source, stage)
