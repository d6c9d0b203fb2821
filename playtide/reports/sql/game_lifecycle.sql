-- uses: dim_game, months_since_release
WITH known AS (
    SELECT * FROM months_since_release WHERE avg_players IS NOT NULL
), games AS (
    SELECT steam_app_id, date_trunc('month', release_date)::DATE AS release_month,
           min(activity_month) AS first_month, max(activity_month) AS last_month,
           CASE WHEN count(activity_month) = 0 THEN 'no_monthly_data'
                WHEN count(month_index) = 0 THEN 'no_release_date'
                WHEN max(month_index) < 0 THEN 'released_after_coverage'
                WHEN min(month_index) > 1 THEN 'launch_not_observed'
                ELSE 'launch_observed' END AS lifecycle_status,
           ifnull(steam_release_context, 'original_launch') AS steam_release_context
    FROM dim_game LEFT JOIN known USING (steam_app_id) GROUP BY ALL
), launches AS (
    SELECT steam_app_id,
           list(avg_players) FILTER (month_index < 0) AS earlier,
           first({'level': avg_players, 'index': month_index} ORDER BY avg_players DESC, month_index)
               FILTER (month_index IN (0, 1, 2, 3)) AS peak,
           map(list(month_index), list(avg_players)) AS level
    FROM known JOIN games USING (steam_app_id) WHERE lifecycle_status = 'launch_observed' GROUP BY 1
), measured AS (
    SELECT steam_app_id, len(earlier) AS months_before, list_max(earlier) AS pre_release_peak_avg,
           IF(earlier IS NULL OR list_max(earlier) < 0.1 * peak.level, 'fresh_launch',
              'pre_release_base') AS launch_type,
           peak.level AS launch_peak_avg, peak.index AS launch_peak_month_index,
           level[6] / nullif(peak.level, 0) AS retention_m6,
           level[12] / nullif(peak.level, 0) AS retention_m12,
           level[24] / nullif(peak.level, 0) AS retention_m24,
           CASE WHEN level[12] IS NULL THEN 'insufficient_history'
                WHEN retention_m12 < 0.3 THEN 'front_loaded'
                WHEN retention_m12 < 0.6 THEN 'gradual_decline'
                WHEN retention_m12 <= 1 THEN 'sustained'
                ELSE 'growing' END AS lifecycle_pattern
    FROM launches
)
SELECT games.*, ifnull(months_before, 0) AS pre_release_months,
       measured.* EXCLUDE (steam_app_id, months_before)
FROM games LEFT JOIN measured USING (steam_app_id)
