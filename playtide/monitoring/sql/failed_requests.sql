SELECT * EXCLUDE (rows_affected)
FROM ingestion_log
WHERE run_timestamp > TIMESTAMPTZ '2026-10-04 12:00:00+00'
  AND NOT regexp_full_match(status, 'success|matched_(auto|manual|imported)|no_coverage')
