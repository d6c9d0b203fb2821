-- uses: fact_discount_episode, complete_fine_days
SELECT steam_app_id, sale_start, activity_date, avg_players,
       CASE WHEN activity_date < sale_start THEN 1
            WHEN activity_date <= sale_end THEN 2
            WHEN activity_date <= sale_end + 7 THEN 3
            ELSE 4 END AS phase_order
FROM fact_discount_episode JOIN complete_fine_days USING (steam_app_id)
WHERE sale_start - activity_date <= 14 AND activity_date - sale_end <= 28
