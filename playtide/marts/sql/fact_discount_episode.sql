-- uses: fact_price_daily
WITH days AS (
    SELECT *, coalesce(max(price_date + 1) FILTER (NOT is_on_sale) OVER so_far,
                       min(price_date) OVER so_far) AS sale_start
    FROM fact_price_daily
    WINDOW so_far AS (PARTITION BY steam_app_id ORDER BY price_date)
)
SELECT steam_app_id, sale_start, md5(concat_ws('|', steam_app_id, sale_start)) AS sale_episode_key,
       game_key, max(price_date) AS sale_end, count(*) AS sale_days,
       max(discount_pct) AS max_discount_pct, avg(discount_pct) AS avg_discount_pct,
       lag(max(price_date)) OVER in_order AS prev_sale_end,
       lead(sale_start) OVER in_order AS next_sale_start
FROM days WHERE is_on_sale
GROUP BY steam_app_id, game_key, sale_start
WINDOW in_order AS (PARTITION BY steam_app_id ORDER BY sale_start)
