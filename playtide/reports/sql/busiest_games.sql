-- uses: fact_activity_monthly, dim_game
SELECT (row_number() OVER (ORDER BY avg_players DESC, steam_app_id))::INT AS position, steam_app_id,
       name, activity_month, avg_players
FROM (FROM fact_activity_monthly QUALIFY activity_month = max(activity_month) OVER ())
JOIN dim_game USING (steam_app_id)
QUALIFY position <= 10
