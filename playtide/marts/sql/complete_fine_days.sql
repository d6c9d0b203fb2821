-- uses: fact_activity_daily
SELECT steam_app_id, activity_date, avg_players, peak_players
FROM fact_activity_daily WHERE data_resolution = '5min' AND observation_count >= 231
