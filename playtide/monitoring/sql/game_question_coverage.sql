-- uses: game_lifecycle, activity_health, fact_price_daily, fact_player_activity, discount_effect
-- uses: anomaly_scores
WITH facts AS (
    SELECT steam_app_id, lifecycle_status, health_class, trend_rank_in_tier,
           steam_app_id IN (SELECT steam_app_id FROM fact_price_daily) AS priced,
           steam_app_id IN (SELECT steam_app_id FROM fact_player_activity
                            WHERE data_resolution = '5min') AS fine,
           (SELECT episode_status FROM discount_effect e WHERE e.steam_app_id = g.steam_app_id
            GROUP BY 1
            ORDER BY episode_status != 'valid', episode_status = 'no_activity_data', count(*) DESC, 1
            LIMIT 1) AS episodes,
           (SELECT max(baseline_days) FROM anomaly_scores s WHERE s.steam_app_id = g.steam_app_id)
               AS history
    FROM tracked_games g
    LEFT JOIN game_lifecycle USING (steam_app_id) LEFT JOIN activity_health USING (steam_app_id)
), answers AS (
    SELECT steam_app_id, lifecycle_status IS NOT NULL AS in_scope,
           unnest(['lifecycle', 'health', 'discounts', 'anomalies']) AS question,
           unnest([nullif(lifecycle_status, 'launch_observed'),
                   IF(trend_rank_in_tier IS NULL, health_class, NULL),
                   IF(NOT priced, 'no_store_prices', IF(episodes IS NULL, 'never_on_sale',
                      IF(NOT fine, 'no_5min_data',
                         replace(nullif(episodes, 'valid'), 'no_activity_data', 'no_overlap')))),
                   IF(NOT fine, 'no_5min_data', IF(history IS NULL, 'no_complete_days',
                      IF(history < 21, 'short_history', NULL)))]) AS obstacle
    FROM facts
)
SELECT steam_app_id, question, in_scope AND obstacle IS NULL AS is_member,
       IF(in_scope, obstacle, 'not_in_dimension') AS reason
FROM answers
