-- uses: fact_player_activity, dim_game, fact_activity_daily, fact_activity_monthly
-- uses: fact_price_snapshot, fact_price_daily, fact_discount_episode, fact_reviews
-- uses: game_lifecycle, lifecycle_curve, lifecycle_typical_curve, activity_health
-- uses: discount_effect, discount_effect_daily, discount_typical, discount_by_depth
-- uses: market_anomalies, ingestion_daily
SELECT 'fact_player_activity' AS table_name, 'marts' AS layer,
       count(*) FILTER (data_resolution != '5min') AS row_count,
       count(*) FILTER (data_resolution = '5min') AS rows_withheld
FROM fact_player_activity
UNION ALL SELECT 'dim_game', 'marts', count(*), 0 FROM dim_game
UNION ALL SELECT 'fact_activity_daily', 'marts', count(*), 0 FROM fact_activity_daily
UNION ALL SELECT 'fact_activity_monthly', 'marts', count(*), 0 FROM fact_activity_monthly
UNION ALL SELECT 'fact_price_snapshot', 'marts', count(*), 0 FROM fact_price_snapshot
UNION ALL SELECT 'fact_price_daily', 'marts', count(*), 0 FROM fact_price_daily
UNION ALL SELECT 'fact_discount_episode', 'marts', count(*), 0 FROM fact_discount_episode
UNION ALL SELECT 'fact_reviews', 'marts', count(*), 0 FROM fact_reviews
UNION ALL SELECT 'game_lifecycle', 'reporting', count(*), 0 FROM game_lifecycle
UNION ALL SELECT 'lifecycle_curve', 'reporting', count(*), 0 FROM lifecycle_curve
UNION ALL SELECT 'lifecycle_typical_curve', 'reporting', count(*), 0 FROM lifecycle_typical_curve
UNION ALL SELECT 'activity_health', 'reporting', count(*), 0 FROM activity_health
UNION ALL SELECT 'discount_effect', 'reporting', count(*), 0 FROM discount_effect
UNION ALL SELECT 'discount_effect_daily', 'reporting', count(*), 0 FROM discount_effect_daily
UNION ALL SELECT 'discount_typical', 'reporting', count(*), 0 FROM discount_typical
UNION ALL SELECT 'discount_by_depth', 'reporting', count(*), 0 FROM discount_by_depth
UNION ALL SELECT 'market_anomalies', 'reporting', count(*), 0 FROM market_anomalies
UNION ALL SELECT 'ingestion_daily', 'observability', count(*), 0 FROM ingestion_daily
