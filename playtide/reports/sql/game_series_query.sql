-- uses: fact_player_activity, fact_activity_daily, fact_activity_monthly, fact_price_snapshot
SELECT *
FROM (SELECT steam_app_id, 'daily' AS series, activity_date::TIMESTAMPTZ AS point_at,
             avg_players AS point_value
      FROM fact_activity_daily WHERE is_complete_day
      UNION ALL SELECT steam_app_id, 'monthly', activity_month, avg_players FROM fact_activity_monthly
      UNION ALL SELECT steam_app_id, 'hourly', recorded_at, player_count FROM fact_player_activity
      WHERE data_resolution = 'hourly'
      UNION ALL SELECT steam_app_id, 'price', observed_at, price_amount FROM fact_price_snapshot
      WHERE shop_id = 61)
WHERE steam_app_id = (SELECT steam_app_id FROM fact_player_activity
                      GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
