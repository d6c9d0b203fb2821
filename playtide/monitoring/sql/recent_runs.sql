-- uses: stage_log_upsert, build_history, ingestion_daily
SELECT 'stages' AS list_name,
       (row_number() OVER (ORDER BY started_at DESC, stage, run_id))::INT AS position,
       run_id || '|' || stage AS item, started_at AS happened_at, status,
       NULL::DOUBLE AS completeness_pct
FROM stage_log_upsert QUALIFY position <= 30
UNION ALL
SELECT 'builds', (row_number() OVER (ORDER BY finished_at DESC, invocation_id))::INT AS position,
       invocation_id, finished_at, overall_status, NULL
FROM build_history QUALIFY position <= 10
UNION ALL
(SELECT 'worst_hourly_day', 1, component, activity_date, NULL, completeness_pct
 FROM ingestion_daily WHERE component = 'hourly_player_counts' AND activity_date < DATE '2026-10-05'
 ORDER BY completeness_pct, activity_date LIMIT 1)
