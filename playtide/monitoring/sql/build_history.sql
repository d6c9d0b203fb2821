-- uses: record_build_results, stage_log_upsert
WITH builds AS (
    SELECT invocation_id, min(run_id) AS run_id, max(generated_at) AS generated_at,
           sum(execution_time_s) AS node_time_s,
           histogram(IF(resource_type = 'seed', 'model', resource_type) || ':' || status) AS n
    FROM record_build_results GROUP BY 1
)
SELECT invocation_id, run_id, started_at, ifnull(finished_at, generated_at) AS finished_at,
       generated_at, node_time_s,
       ifnull(n['model:success'], 0)::BIGINT AS models_ok,
       ifnull(n['model:error'], 0)::BIGINT AS models_error,
       ifnull(n['model:skipped'], 0)::BIGINT AS models_skipped,
       ifnull(n['test:pass'], 0)::BIGINT AS tests_pass,
       ifnull(n['test:warn'], 0)::BIGINT AS tests_warn,
       (ifnull(n['test:fail'], 0) + ifnull(n['test:error'], 0))::BIGINT AS tests_fail,
       ifnull(n['test:skipped'], 0)::BIGINT AS tests_skipped,
       IF(greatest(models_error, tests_fail) > 0, 'failed',
          IF(greatest(tests_warn, models_skipped, tests_skipped) > 0, 'warn', 'success'))
           AS overall_status
FROM builds LEFT JOIN (FROM stage_log_upsert WHERE stage = 'dbt_build') USING (run_id)
