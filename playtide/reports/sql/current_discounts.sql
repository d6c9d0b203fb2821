-- uses: fact_price_daily, dim_game
SELECT steam_app_id, row_number() OVER (ORDER BY discount_pct DESC, steam_app_id) AS position, name,
       price_date, price_amount, regular_amount, discount_pct, currency
FROM (FROM fact_price_daily QUALIFY price_date = max(price_date) OVER ())
JOIN dim_game USING (steam_app_id)
WHERE is_on_sale
