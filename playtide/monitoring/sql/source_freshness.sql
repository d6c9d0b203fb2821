-- uses: stage_monthly_scrape
SELECT 'hourly_player_counts' AS component, max(recorded_at) AS latest_data_at
FROM hourly_readings WHERE player_count IS NOT NULL
UNION ALL SELECT 'prices', max(run_timestamp) FROM ingestion_log
WHERE source = 'itad' AND stage = 'price_history' AND status = 'success'
UNION ALL SELECT 'app_details', max(fetched_at_utc) FROM detail_fetches WHERE data IS NOT NULL
UNION ALL SELECT 'reviews', max(fetched_at) FROM review_fetches
WHERE list_count([r.recommendationid FOR r IN reviews]) > 0
UNION ALL SELECT 'steamcharts_monthly', max(fetched_at_utc) FROM stage_monthly_scrape
