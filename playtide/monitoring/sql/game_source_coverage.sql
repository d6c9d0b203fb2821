-- uses: tracked_games_load, tracked_scope, source_id_mapping, stage_price_history
-- uses: stage_player_counts, stage_monthly_scrape, stage_monthly_archive, stage_reviews
-- uses: stage_critic_reviews
WITH received AS (
    SELECT steam_app_id, 'price' AS kind, observed_at AS t FROM stage_price_history
    UNION ALL SELECT steam_app_id, data_resolution, recorded_at FROM stage_player_counts
    UNION ALL (SELECT steam_app_id, 'month', activity_month FROM stage_monthly_scrape
               UNION SELECT steam_app_id, 'month', activity_month FROM stage_monthly_archive)
    UNION ALL SELECT steam_app_id, 'review', NULL FROM stage_reviews
    UNION ALL SELECT steam_app_id, 'critic', NULL FROM stage_critic_reviews
), counts AS (
    SELECT steam_app_id, count(*) FILTER (kind = 'price') AS price_rows,
           count(*) FILTER (kind = 'hourly') AS hourly_rows,
           count(*) FILTER (kind = '5min') AS backfill_5min_rows,
           count(*) FILTER (kind = 'month') AS monthly_rows,
           count(*) FILTER (kind = 'review') AS review_rows,
           count(*) FILTER (kind = 'critic') AS critic_review_rows,
           price_rows > 0 AS has_prices, hourly_rows > 0 AS has_hourly_activity,
           backfill_5min_rows > 0 AS has_5min_backfill, monthly_rows > 0 AS has_monthly_activity,
           review_rows > 0 AS has_reviews, critic_review_rows > 0 AS has_critic_reviews,
           max(t) FILTER (kind = 'price') AS last_price_event_at,
           max(t) FILTER (kind = 'hourly') AS last_hourly_at
    FROM tracked_games LEFT JOIN received USING (steam_app_id) GROUP BY 1
)
SELECT steam_app_id, is_active, game_key IS NOT NULL AS in_dim_game,
       regexp_full_match(i.status, 'matched_(auto|manual|imported)') IS TRUE AS has_itad_id,
       i.status AS itad_status, i.source_game_id AS itad_game_id, o.status AS opencritic_status,
       counts.* EXCLUDE (steam_app_id)
FROM tracked_games_load JOIN counts USING (steam_app_id) LEFT JOIN tracked_scope USING (steam_app_id)
LEFT JOIN (FROM source_id_mapping WHERE source = 'itad') i USING (steam_app_id)
LEFT JOIN (FROM source_id_mapping WHERE source = 'opencritic') o USING (steam_app_id)
