-- uses: market_anomalies
WITH days AS (
    SELECT steam_app_id, ifnull(sale_discount_pct, 0) AS cut,
           ((z_score >= 3 AND games_flagged_same_day < 3) IS TRUE)::INT AS surge
    FROM market_anomalies SEMI JOIN (FROM market_anomalies WHERE during_sale) USING (steam_app_id)
    WHERE anomaly_status = 'scored'
)
SELECT steam_app_id, count(*) FILTER (cut >= 50) AS deep_days,
       count(*) FILTER (cut >= 50 AND surge = 1) AS deep_surges,
       (SELECT avg(surge) FILTER (cut >= 50) / nullif(avg(surge) FILTER (cut = 0), 0) FROM days)
           AS deep_to_none_ratio,
       (SELECT avg(surge) FILTER (cut >= 50) / nullif(avg(surge) FILTER (cut = 0), 0) FROM days
        WHERE steam_app_id != game.steam_app_id) AS ratio_without_game
FROM days game
GROUP BY steam_app_id
