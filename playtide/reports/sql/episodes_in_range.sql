-- uses: complete_fine_days, fact_discount_episode
SELECT steam_app_id, sale_start, sale_end, max_discount_pct,
       min(activity_date) AS range_start, max(activity_date) AS range_end
FROM fact_discount_episode JOIN complete_fine_days USING (steam_app_id)
GROUP BY ALL HAVING sale_end + 1 >= range_start AND sale_start <= range_end
