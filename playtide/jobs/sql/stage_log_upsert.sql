SELECT run_id, stage, flow_name,
       (MAP {'ingest_prices': 'prices', 'ingest_app_details': 'app_details', 'ingest_reviews': 'reviews',
             'ingest_steamcharts': 'steamcharts_monthly', 'dbt_build': 'dbt_build'})[stage] AS component,
       status, started_at, finished_at,
       epoch_us(finished_at) // 1000000 - epoch_us(started_at) // 1000000 AS duration_s,
       records_in, records_out, error_message
FROM stage_log
WHERE write_id IN (SELECT max(write_id) FROM stage_log GROUP BY run_id, stage)
