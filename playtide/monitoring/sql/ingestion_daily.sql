-- uses: stage_ingestion_log, tracked_games_load
WITH calendar AS (
    SELECT component, component = 'hourly_player_counts' AS is_hourly,
           unnest(generate_series(min(logged_date_utc), DATE '2026-10-05', INTERVAL 1 DAY))::DATE
               AS logged_date_utc,
           (SELECT count(*) FROM tracked_games_load WHERE is_active) AS active
    FROM stage_ingestion_log WHERE component IS NOT NULL GROUP BY 1
), days AS (
    SELECT component, logged_date_utc AS activity_date, count(log_id) AS attempts,
           count(nullif(is_success, false)) AS successes, count(nullif(is_failure, false)) AS failures,
           sum(ifnull(rows_affected, 0))::BIGINT AS rows_affected,
           count(DISTINCT steam_app_id) AS games_attempted,
           count(DISTINCT IF(is_success, steam_app_id, NULL)) AS games_succeeded,
           active * IF(is_hourly, 24, 1) AS expected,
           IF(is_hourly,
              count(DISTINCT IF(is_success, concat(steam_app_id, '@', hour(logged_at)), NULL)),
              games_succeeded) AS succeeded_slots
    FROM calendar LEFT JOIN stage_ingestion_log USING (component, logged_date_utc)
    GROUP BY component, logged_date_utc, is_hourly, active
)
SELECT *, ((2000 * succeeded_slots + expected) // nullif(2 * expected, 0)) / 10 AS completeness_pct
FROM days
