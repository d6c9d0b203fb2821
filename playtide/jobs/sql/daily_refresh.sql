-- uses: resolve_source_ids, price_history_ingest, app_details_ingest, review_pages_ingest
-- uses: stored_answers
WITH outcomes AS (
    SELECT run_at, 'resolve_ids' AS stage, IF(is_matched, 'success', 'unmatched') AS status
    FROM resolve_source_ids
    UNION ALL SELECT run_at, 'ingest_prices', status FROM price_history_ingest
    UNION ALL SELECT run_at, 'ingest_app_details', status FROM app_details_ingest
    UNION ALL SELECT run_at, 'ingest_reviews', status FROM review_pages_ingest
    UNION ALL
    SELECT run_at, 'ingest_steamcharts',
           IF(http_status = 404, 'not_found',
              IF(http_status = 200 AND len(split(body, '<table')) = 2
                     AND [trim(h) FOR h IN regexp_extract_all(body, '<th\b[^>]*>([^<]*)', 1)]
                         = ['Month', 'Avg. Players', 'Gain', '% Gain', 'Peak Players'],
                 'success', 'error'))
    FROM stored_answers WHERE source = 'monthly_page'
), runs AS (
    SELECT DISTINCT run_at FROM api_responses WHERE source = 'id_lookup'
), checked AS (
    FROM outcomes
    UNION ALL
    SELECT run_at, 'freshness_check',
           IF(EXISTS (FROM hourly_readings WHERE recorded_at BETWEEN run_at - INTERVAL 3 HOUR AND run_at),
              'success', 'error')
    FROM runs
), counted AS (
    SELECT run_at, stage, count(status) AS games, count(*) FILTER (status = 'success') AS good,
           IF(stage = 'resolve_ids', games > 0 AND good = 0, count(*) FILTER (status = 'error') > 0)
               AS failed
    FROM (SELECT run_at, unnest(['resolve_ids', 'ingest_prices', 'ingest_app_details', 'ingest_reviews',
                                 'ingest_steamcharts', 'freshness_check', 'dbt_build']) AS stage
          FROM runs)
    LEFT JOIN checked USING (run_at, stage) GROUP BY 1, 2
), gated AS (
    SELECT *, stage = 'dbt_build' AND bool_or(failed) OVER run
              OR stage = 'ingest_prices' AND bool_or(failed AND stage = 'resolve_ids') OVER run
                  AS skipped
    FROM counted WINDOW run AS (PARTITION BY run_at)
)
SELECT run_at, stage, IF(skipped, 'skipped', IF(failed, 'failed', 'success')) AS status,
       IF(skipped OR stage = 'dbt_build', NULL, games) AS records_in,
       IF(records_in IS NULL OR failed AND stage != 'resolve_ids', NULL, good) AS records_out
FROM gated
