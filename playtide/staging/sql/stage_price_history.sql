-- uses: price_records
SELECT DISTINCT ON (itad_game_id, shop_id, observed_at) * EXCLUDE (source_file, place)
FROM price_records
ORDER BY fetched_at_utc DESC, price_amount = 0 AND discount_pct = 0, discount_pct DESC,
         price_amount, source_file DESC, place
