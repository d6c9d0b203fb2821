-- uses: discount_effect, days_around_discounts
SELECT steam_app_id, sale_start, activity_date,
       md5(concat_ws('|', sale_episode_key, activity_date)) AS episode_day_key, sale_episode_key,
       ['before', 'during', 'first_week_after', 'weeks_2_4_after'][phase_order] AS phase,
       sale_end, max_discount_pct, avg_players, baseline_avg,
       avg_players / nullif(baseline_avg, 0) AS vs_baseline, lift_during
FROM days_around_discounts JOIN discount_effect USING (steam_app_id, sale_start)
WHERE episode_status = 'valid'
