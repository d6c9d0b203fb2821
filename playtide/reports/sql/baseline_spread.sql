-- uses: lifecycle_curve, activity_health, clean_episodes
WITH levels AS (
    SELECT DISTINCT 'launch_peak' AS measure, steam_app_id, launch_peak_avg AS v
    FROM lifecycle_curve WHERE is_settled
    UNION ALL SELECT 'start_level', steam_app_id, start_level_3m FROM activity_health
    UNION ALL SELECT 'discount_baseline', steam_app_id, baseline_avg FROM clean_episodes
    UNION ALL SELECT 'discount_baseline_per_game', steam_app_id, median(baseline_avg)
    FROM clean_episodes GROUP BY ALL
)
SELECT measure, count(v) AS n_values, min(v) AS min_value,
       first(steam_app_id ORDER BY v, steam_app_id) AS min_app_id, median(v) AS median_value,
       max(v) AS max_value, first(steam_app_id ORDER BY v DESC, steam_app_id) AS max_app_id
FROM unnest(['launch_peak', 'start_level', 'discount_baseline', 'discount_baseline_per_game'])
    t(measure)
LEFT JOIN (FROM levels WHERE v IS NOT NULL) USING (measure)
GROUP BY 1
