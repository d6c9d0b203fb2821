-- uses: tracked_scope, fact_activity_monthly
WITH known AS (
    SELECT *, date_diff('month', max(activity_month) OVER (), activity_month) + 11 AS x
    FROM fact_activity_monthly WHERE avg_players IS NOT NULL
), lines AS (
    SELECT steam_app_id, count(*) AS n, list(ln(avg_players) ORDER BY x) AS y,
           avg(IF(x IN (0, 1, 2), avg_players, NULL)) AS opening,
           avg(IF(x IN (9, 10, 11), avg_players, NULL)) AS closing,
           count(DISTINCT avg_players) = 1 AS is_flat,
           covar_pop(ln(avg_players), x ORDER BY x) / nullif(var_pop(x ORDER BY x), 0) AS slope,
           corr(ln(avg_players), x) ** 2 AS fit
    FROM known WHERE x >= 0 AND avg_players > 0 GROUP BY 1
), classed AS (
    SELECT steam_app_id,
           (SELECT (max(activity_month) - INTERVAL 11 MONTH)::DATE FROM known) AS window_start,
           (SELECT max(activity_month) FROM known) AS window_end,
           first_month, ifnull(n, 0) AS months_in_window, opening AS start_level_3m,
           closing AS current_level_3m, closing / opening - 1 AS change_12m_pct,
           IF(n > 1, IF(is_flat, 0, exp(slope) - 1), NULL) AS trend_monthly_pct,
           IF(n > 1, IF(is_flat, 1, fit), NULL) AS trend_r2,
           list_stddev_samp([y[i + 1] - y[i] FOR i IN range(1, n)]) AS volatility,
           CASE WHEN closing < 1000 THEN 'small'
                WHEN closing < 10000 THEN 'medium'
                WHEN closing < 100000 THEN 'large'
                WHEN closing IS NOT NULL THEN 'very_large' END AS size_tier,
           CASE WHEN first_x IS NULL THEN 'no_monthly_data'
                WHEN first_x > 0 THEN 'too_recent'
                WHEN months_in_window < 9 THEN 'insufficient_history'
                WHEN trend_monthly_pct <= -0.03 AND trend_r2 >= 0.5 THEN 'declining'
                WHEN trend_monthly_pct >= 0.03 AND trend_r2 >= 0.5 THEN 'growing'
                WHEN abs(trend_monthly_pct) < 0.03 THEN 'stable'
                ELSE 'volatile' END AS health_class
    FROM tracked_scope
    LEFT JOIN (SELECT steam_app_id, min(activity_month) AS first_month, min(x) AS first_x
               FROM known GROUP BY 1) USING (steam_app_id)
    LEFT JOIN lines USING (steam_app_id)
), judged AS (
    SELECT * FROM classed WHERE health_class IN ('declining', 'growing', 'stable', 'volatile')
)
SELECT classed.*, trend_rank_in_tier
FROM classed
LEFT JOIN (SELECT g.steam_app_id, 1 + count(better.steam_app_id) AS trend_rank_in_tier
           FROM judged g LEFT JOIN judged better
               ON better.size_tier = g.size_tier AND better.trend_monthly_pct > g.trend_monthly_pct
           GROUP BY 1) USING (steam_app_id)
