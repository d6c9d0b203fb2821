-- uses: stage_ingestion_log, stage_log_upsert, record_build_results
WITH builds AS (
    SELECT max(generated_at) AS t, NOT bool_or(is_error) AS is_good
    FROM record_build_results GROUP BY invocation_id
), times AS (
    SELECT component, max(tried) AS last_attempt_at, max(succeeded) AS last_success_at
    FROM (SELECT component, logged_at AS tried, IF(is_success, logged_at, NULL) AS succeeded
          FROM stage_ingestion_log
          UNION ALL SELECT component, started_at, IF(status = 'success', finished_at, NULL)
          FROM stage_log_upsert
          UNION ALL SELECT 'dbt_build', t, IF(is_good, t, NULL) FROM builds)
    GROUP BY 1
), verdicts AS (
    SELECT component, max(logged_at) - INTERVAL 6 HOUR AS t, 1 AS on_tie,
           IF(bool_or(is_success), IF(bool_or(is_failure), 'partial', 'success'), 'failed') AS status,
           first(error_message ORDER BY logged_at DESC, error_message DESC)
               FILTER (is_failure AND error_message IS NOT NULL) AS last_error
    FROM (FROM stage_ingestion_log
          QUALIFY rank() OVER (PARTITION BY component ORDER BY date_trunc(
              IF(component = 'hourly_player_counts', 'hour', 'day'), logged_at) DESC) = 1)
    GROUP BY 1
    UNION ALL
    SELECT component, max(started_at), 2, first(status ORDER BY started_at DESC, run_id DESC),
           first(error_message ORDER BY started_at DESC, error_message DESC)
               FILTER (error_message IS NOT NULL)
    FROM stage_log_upsert GROUP BY 1
), described AS (
    SELECT DISTINCT ON (component) component, last_attempt_at, last_success_at,
           ifnull(status, 'never_run') AS last_status, last_error,
           date_diff('second', last_success_at, TIMESTAMPTZ '2026-10-05 12:00:00+00') AS seconds
    FROM unnest(['hourly_player_counts', 'prices', 'app_details', 'reviews', 'steamcharts_monthly',
                 'dbt_build']) c(component)
    LEFT JOIN times USING (component) LEFT JOIN verdicts USING (component)
    ORDER BY t DESC, on_tie
)
SELECT * EXCLUDE (seconds), sign(seconds) * ((abs(seconds) + 18) // 36) / 100 AS hours_since_last_success,
       IF(component = 'hourly_player_counts', 2, 26)::DOUBLE AS ok_hours,
       IF(seconds IS NULL OR last_status IN ('failed', 'partial', 'skipped')
              OR component = 'dbt_build'
                 AND (SELECT NOT is_good FROM builds ORDER BY t DESC, is_good LIMIT 1),
          'fail', IF(hours_since_last_success > ok_hours, 'warn', 'ok')) AS health_status
FROM described
