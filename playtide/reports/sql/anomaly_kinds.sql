-- uses: market_anomalies
SELECT kind, count(anomaly_key) AS flags, count(DISTINCT activity_date) AS dates,
       count(DISTINCT steam_app_id) AS games, count(sale_start) AS flags_during_sale
FROM unnest(['market_wide', 'surge', 'drop']) t(kind)
LEFT JOIN market_anomalies
    ON is_anomaly AND kind = IF(is_market_wide, 'market_wide', IF(z_score > 0, 'surge', 'drop'))
GROUP BY 1
