-- uses: fact_discount_episode, days_around_discounts
WITH phases AS (
    SELECT steam_app_id, sale_start,
           map(list(phase_order), list(mean)) AS mean, map(list(phase_order), list(n)) AS n
    FROM (SELECT steam_app_id, sale_start, phase_order, avg(avg_players) AS mean, count(*) AS n
          FROM days_around_discounts GROUP BY ALL)
    GROUP BY ALL
)
SELECT steam_app_id, sale_start, sale_episode_key, sale_end, sale_days, max_discount_pct,
       avg_discount_pct, mean[1] AS baseline_avg, mean[2] AS during_avg, mean[3] AS post_early_avg,
       mean[4] AS post_late_avg, ifnull(n[1], 0) AS baseline_days, ifnull(n[2], 0) AS during_days,
       ifnull(n[3], 0) AS post_early_days, ifnull(n[4], 0) AS post_late_days,
       mean[2] / nullif(mean[1], 0) - 1 AS lift_during,
       mean[3] / nullif(mean[1], 0) - 1 AS lift_post_early,
       mean[4] / nullif(mean[1], 0) - 1 AS lift_post_late,
       (next_sale_start - sale_end <= 28) IS TRUE AS post_window_confounded,
       CASE WHEN n IS NULL THEN 'no_activity_data'
            WHEN sale_start - prev_sale_end <= 14 THEN 'baseline_contaminated'
            WHEN baseline_days < 12 THEN 'insufficient_baseline'
            WHEN during_days < 0.8 * sale_days THEN 'insufficient_during'
            WHEN post_late_days < 15 THEN 'insufficient_post'
            ELSE 'valid' END AS episode_status,
       CASE WHEN episode_status != 'valid' THEN NULL
            WHEN lift_during < 0.05 THEN 'no_lift'
            WHEN abs(lift_post_late) <= 0.1 THEN 'returned_to_baseline'
            WHEN lift_post_late > 0.1 THEN 'elevated_after'
            ELSE 'below_baseline_after' END AS sale_outcome
FROM fact_discount_episode LEFT JOIN phases USING (steam_app_id, sale_start)
