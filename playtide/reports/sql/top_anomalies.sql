-- uses: market_anomalies, dim_game
SELECT (row_number() OVER (ORDER BY -abs(z_score), steam_app_id, activity_date))::INT AS position,
       steam_app_id, name, activity_date, direction, z_score, avg_players
FROM market_anomalies JOIN dim_game USING (steam_app_id)
WHERE games_flagged_same_day < 3
QUALIFY position <= 10
