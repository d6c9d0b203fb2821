-- uses: stage_ingestion_log
SELECT component, date_trunc('hour', logged_at) AS hour_start, count(*) AS attempts,
       count(*) FILTER (is_success) AS successes, count(*) FILTER (is_failure) AS failures,
       max(logged_at) AS last_logged_at,
       IF(successes > 0, IF(failures > 0, 'partial', 'success'), 'failed') AS hour_status
FROM stage_ingestion_log WHERE component IS NOT NULL
GROUP BY 1, 2
