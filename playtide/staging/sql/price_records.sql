SELECT steam_app_id, r.itad_game_id, r.shop.id AS shop_id,
       try_cast(r.timestamp AS TIMESTAMPTZ) AS observed_at, r.shop.name AS shop_name,
       r.deal.price.amount AS price_amount, r.deal.price.amount_int AS price_amount_int,
       r.deal.regular.amount AS regular_amount, r.deal.regular.amount_int AS regular_amount_int,
       r.deal.cut AS discount_pct, r.deal.price.currency, fetched_at_utc, source_file, place
FROM (SELECT * EXCLUDE (records), unnest(records) AS r, generate_subscripts(records, 1) AS place
      FROM price_fetches)
WHERE r.itad_game_id IS NOT NULL AND shop_id IS NOT NULL AND observed_at IS NOT NULL
