-- uses: complete_fine_days, fact_price_daily
SELECT steam_app_id, is_on_sale, count(*) AS days, avg(avg_players) AS avg_players
FROM complete_fine_days JOIN fact_price_daily USING (steam_app_id)
WHERE price_date = activity_date
GROUP BY ALL
