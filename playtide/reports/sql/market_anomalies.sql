-- uses: anomaly_scores, fact_discount_episode, dim_game
SELECT s.steam_app_id, activity_date,
       md5(concat_ws('|', s.steam_app_id, activity_date)) AS anomaly_key, g.game_key, avg_players,
       baseline_players, anomaly_status, z_score, is_anomaly, direction,
       IF(is_anomaly, count(*) OVER (PARTITION BY activity_date, direction, is_anomaly), NULL)
           AS games_flagged_same_day,
       (games_flagged_same_day >= 3) IS TRUE AS is_market_wide, sale_start IS NOT NULL AS during_sale,
       sale_start, max_discount_pct AS sale_discount_pct,
       (activity_date - release_date BETWEEN -7 AND 7) IS TRUE AS near_release
FROM anomaly_scores s
JOIN dim_game g ON g.steam_app_id = s.steam_app_id
LEFT JOIN fact_discount_episode e
    ON e.steam_app_id = s.steam_app_id AND activity_date >= sale_start AND activity_date <= sale_end
