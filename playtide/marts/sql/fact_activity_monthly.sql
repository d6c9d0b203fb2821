-- uses: tracked_scope, stage_monthly_scrape, stage_monthly_archive
WITH filling AS (
    SELECT DISTINCT ON (steam_app_id, activity_month) *, 'kaggle' AS source
    FROM stage_monthly_archive ANTI JOIN stage_monthly_scrape USING (steam_app_id, activity_month)
    ORDER BY avg_players DESC, peak_players DESC, gain DESC, gain_percent DESC
)
SELECT steam_app_id, activity_month,
       md5(concat_ws('|', steam_app_id, activity_month)) AS activity_monthly_key, game_key,
       avg_players, peak_players, gain, gain_percent, 'monthly' AS data_resolution, source
FROM (SELECT *, 'steamcharts' AS source FROM stage_monthly_scrape UNION ALL BY NAME FROM filling)
JOIN tracked_scope USING (steam_app_id)
WHERE activity_month IS NOT NULL
