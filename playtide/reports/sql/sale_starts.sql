-- uses: fact_price_snapshot
SELECT steam_app_id, count(*) AS price_events,
       len(regexp_extract_all(
           string_agg(IF(is_on_sale, 'S', '-'), '' ORDER BY observed_at, itad_game_id), 'S+'))
           AS sale_starts,
       max(discount_pct) AS deepest_discount_pct, min(observed_at) AS first_observed_at
FROM fact_price_snapshot WHERE shop_id = 61
GROUP BY 1 HAVING count(*) >= 3
