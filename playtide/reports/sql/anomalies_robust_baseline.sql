-- uses: trailing_baselines
WITH centred AS (
    SELECT *, IF(len(baseline) >= 21, list_median(baseline), NULL) AS centre FROM trailing_baselines
)
SELECT steam_app_id, activity_date, avg_players, len(baseline) AS baseline_days,
       exp(centre) AS baseline_players,
       list_median([abs(x - centre) FOR x IN baseline]) AS baseline_log_mad,
       (ln(avg_players) - centre) / nullif(1.4826 * baseline_log_mad, 0) AS robust_z,
       (abs(robust_z) >= 3) IS TRUE AS is_anomaly
FROM centred
