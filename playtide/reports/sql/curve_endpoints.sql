-- uses: lifecycle_curve, indexed_trend
WITH ends AS (
    SELECT DISTINCT ON (curve, steam_app_id) *
    FROM (SELECT 'lifecycle' AS curve, steam_app_id, activity_month, vs_launch_peak AS end_value
          FROM lifecycle_curve
          UNION ALL SELECT 'trend', steam_app_id, activity_month, vs_start FROM indexed_trend)
    ORDER BY activity_month DESC
)
SELECT *,
       end_value IS NOT NULL
           AND row_number() OVER (PARTITION BY curve ORDER BY end_value DESC, steam_app_id) = 1
           AS is_highest,
       end_value IS NOT NULL
           AND row_number() OVER (PARTITION BY curve ORDER BY end_value, steam_app_id) = 1
           AS is_lowest
FROM ends
