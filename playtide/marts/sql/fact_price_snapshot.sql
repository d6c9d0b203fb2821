-- uses: tracked_scope, stage_price_history
SELECT itad_game_id, shop_id, observed_at,
       md5(concat_ws('|', itad_game_id, shop_id, observed_at)) AS snapshot_id, game_key,
       steam_app_id, shop_name, price_amount, price_amount_int, regular_amount, regular_amount_int,
       discount_pct, currency, (discount_pct > 0) IS TRUE AS is_on_sale
FROM stage_price_history JOIN tracked_scope USING (steam_app_id)
