-- uses: trailing_baselines
WITH moments AS (
    SELECT *, len(baseline) AS n, list_avg(baseline) AS mean, list_stddev_samp(baseline) AS spread,
           IF(n >= 21, mean, NULL) AS centre, (ln(avg_players) - centre) / nullif(spread, 0) AS z
    FROM trailing_baselines
)
SELECT steam_app_id, activity_date, avg_players, n AS baseline_days, mean AS baseline_log_mean,
       spread AS baseline_log_stddev, IF(n < 21, 'insufficient_baseline', 'scored') AS anomaly_status,
       z AS z_score, (abs(z) >= 3) IS TRUE AS is_anomaly,
       IF(z > 0, 'spike', IF(z < 0, 'drop', NULL)) AS direction, exp(centre) AS baseline_players,
       exp(centre - 3 * spread) AS band_lower_players, exp(centre + 3 * spread) AS band_upper_players
FROM moments
