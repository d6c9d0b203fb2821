-- uses: dim_game, fact_activity_monthly, fact_price_snapshot
SELECT 'monthly' AS missing, steam_app_id, name
FROM dim_game ANTI JOIN fact_activity_monthly USING (steam_app_id)
UNION ALL
SELECT 'prices', steam_app_id, name FROM dim_game ANTI JOIN fact_price_snapshot USING (steam_app_id)
