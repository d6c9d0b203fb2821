-- uses: market_anomalies
WITH rates AS (
    SELECT IF(NOT during_sale, 'none', IF(sale_discount_pct < 50, 'under_50', '50_or_more')) AS bucket,
           count(*) AS days, count(*) FILTER (z_score >= 3 AND games_flagged_same_day < 3) AS surges,
           surges / days AS surge_rate
    FROM market_anomalies SEMI JOIN (FROM market_anomalies WHERE during_sale) USING (steam_app_id)
    WHERE anomaly_status = 'scored' GROUP BY 1
)
SELECT *, (SELECT surge_rate FROM rates WHERE bucket = '50_or_more')
          / (SELECT nullif(surge_rate, 0) FROM rates WHERE bucket = 'none') AS deep_to_none_ratio
FROM rates
