-- uses: stage_log_upsert
WITH runs AS (
    SELECT run_id,
           list(IF(status = 'success' AND (stage != 'resolve_ids' OR records_out > 0), stage, ''))
               AS passed
    FROM stage_log_upsert GROUP BY 1
), blocked AS (
    SELECT run_id, [s FOR s IN ['resolve_ids', 'ingest_prices', 'ingest_app_details', 'ingest_reviews',
                                'ingest_steamcharts', 'freshness_check']
                    IF NOT list_contains(passed, s)] AS names
    FROM runs
)
SELECT run_id, 6 - len(names) AS stages_passed, len(names) = 0 AS is_ready,
       list_aggregate(names, 'string_agg', ', ') AS blockers
FROM blocked
