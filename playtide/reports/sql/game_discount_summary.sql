-- uses: discount_effect
WITH games AS (
    SELECT steam_app_id, count(*) AS valid_episodes,
           count(*) FILTER (lift_during >= 0.05) AS bumped_episodes, median(lift_during) AS median_lift,
           list(e ORDER BY lift_during, sale_start)[(count(*) + 1) // 2] AS middle
    FROM discount_effect e WHERE episode_status = 'valid' GROUP BY 1
)
SELECT * EXCLUDE (middle), middle.sale_start AS middle_sale_start, middle.lift_during AS middle_lift,
       middle.baseline_avg AS middle_baseline_avg, middle.during_avg AS middle_during_avg
FROM games
