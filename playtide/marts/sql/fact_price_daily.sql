-- uses: fact_price_snapshot
WITH closing AS (
    SELECT DISTINCT ON (steam_app_id, observed_at::DATE) *, observed_at::DATE AS changed_on
    FROM fact_price_snapshot WHERE shop_id = 61 ORDER BY observed_at DESC, itad_game_id DESC
), states AS (
    SELECT c.steam_app_id, c.game_key, c.changed_on, c.is_on_sale,
           arg_max(e.price_amount, e.changed_on) AS price_amount,
           arg_max(e.regular_amount, e.changed_on) AS regular_amount,
           arg_max(e.discount_pct, e.changed_on) AS discount_pct,
           arg_max(e.currency, e.changed_on) AS currency
    FROM closing c JOIN closing e ON e.steam_app_id = c.steam_app_id AND e.changed_on <= c.changed_on
    GROUP BY ALL
), days AS (
    SELECT steam_app_id, list(changed_on) AS changes,
           unnest(generate_series(min(changed_on), DATE '2026-10-05', INTERVAL 1 DAY))::DATE AS day
    FROM closing GROUP BY 1
), dated AS (
    SELECT steam_app_id, day, list_max([c FOR c IN changes IF c <= day]) AS changed_on FROM days
)
SELECT steam_app_id, day AS price_date, md5(concat_ws('|', steam_app_id, day)) AS price_day_key,
       game_key, price_amount, regular_amount, discount_pct, is_on_sale,
       changed_on AS last_price_event_date, (day - changed_on)::INT AS days_since_price_event,
       IF(price_amount = 0, 'free',
          IF(day - changed_on > 400, 'long_static', IF(day - changed_on > 120, 'aging', 'recent')))
           AS price_freshness,
       currency
FROM dated JOIN states USING (steam_app_id, changed_on)
WHERE price_amount IS NOT NULL
