-- uses: discount_effect, dim_game
SELECT (row_number() OVER (ORDER BY lift_during DESC, steam_app_id, sale_start))::INT AS position,
       steam_app_id, name, sale_start, max_discount_pct, lift_during
FROM discount_effect JOIN dim_game USING (steam_app_id)
WHERE episode_status = 'valid'
QUALIFY position <= 10
