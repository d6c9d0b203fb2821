WITH files AS (
    SELECT write_id, run_id, started_at, try_cast(run_results AS JSON) AS j,
           j ->> '$.metadata.invocation_id' AS invocation_id, j -> '$.results[*]' AS results,
           try_cast(j ->> '$.metadata.generated_at' AS TIMESTAMPTZ) AS generated_at,
           try_cast(j ->> '$.metadata.invocation_started_at' AS TIMESTAMPTZ) AS began_at
    FROM stage_log
), accepted AS (
    SELECT write_id, run_id, invocation_id, generated_at, unnest(results) AS r,
           generate_subscripts(results, 1) AS place
    FROM files
    WHERE invocation_id IS NOT NULL AND generated_at IS NOT NULL
      AND ifnull(began_at, generated_at) >= started_at
      AND len([1 FOR r IN results IF (r ->> 'unique_id') IS NULL OR (r ->> 'status') IS NULL]) = 0
)
SELECT DISTINCT ON (invocation_id, unique_id)
       invocation_id, r ->> 'unique_id' AS unique_id, run_id,
       split_part(unique_id, '.', 1) AS resource_type, r ->> 'status' AS status,
       status IN ('error', 'fail') AS is_error, (r ->> 'execution_time')::DOUBLE AS execution_time_s,
       (r ->> '$.adapter_response.rows_affected')::INT AS rows_affected,
       (r ->> 'failures')::INT AS failures, r ->> 'message' AS message, generated_at
FROM accepted ORDER BY write_id DESC, place DESC
