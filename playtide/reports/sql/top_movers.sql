-- uses: live_snapshot, dim_game
WITH movers AS (
    FROM live_snapshot WHERE vs_last_month IS NOT NULL
    QUALIFY least(row_number() OVER (ORDER BY vs_last_month, steam_app_id),
                  row_number() OVER (ORDER BY vs_last_month DESC, steam_app_id)) <= 6
)
SELECT steam_app_id, (row_number() OVER (ORDER BY vs_last_month DESC, steam_app_id))::INT AS position,
       name, IF(vs_last_month < 0, 'Down', 'Up') AS direction, vs_last_month, avg_7d, last_month_avg,
       launched_in_month
FROM movers JOIN dim_game USING (steam_app_id)
