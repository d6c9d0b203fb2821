-- uses: dim_game, fact_player_activity, fact_activity_monthly, fact_price_snapshot, fact_reviews
-- uses: fact_discount_episode, anomaly_scores
FROM (SELECT count(*) AS games, count(*) FILTER (is_free) AS free_games FROM dim_game)
POSITIONAL JOIN (SELECT count(*) AS readings FROM fact_player_activity)
POSITIONAL JOIN (SELECT count(DISTINCT steam_app_id) AS live_games, min(recorded_at) AS live_first,
                        max(recorded_at) AS live_last
                 FROM fact_player_activity WHERE data_resolution = 'hourly')
POSITIONAL JOIN (SELECT count(DISTINCT steam_app_id) AS fine_games,
                        min(recorded_at)::DATE AS fine_first, max(recorded_at)::DATE AS fine_last
                 FROM fact_player_activity WHERE data_resolution = '5min')
POSITIONAL JOIN (SELECT count(*) AS monthly_rows, count(DISTINCT steam_app_id) AS monthly_games,
                        min(activity_month) AS monthly_first, max(activity_month) AS monthly_last
                 FROM fact_activity_monthly)
POSITIONAL JOIN (SELECT count(*) AS price_changes, count(DISTINCT shop_id) AS shops,
                        count(DISTINCT steam_app_id) AS price_games, min(observed_at) AS price_first
                 FROM fact_price_snapshot)
POSITIONAL JOIN (SELECT count(*) AS reviews, count(DISTINCT steam_app_id) AS review_games
                 FROM fact_reviews)
POSITIONAL JOIN (SELECT count(*) AS sale_periods FROM fact_discount_episode)
POSITIONAL JOIN (SELECT count(*) AS days_checked FROM anomaly_scores)
