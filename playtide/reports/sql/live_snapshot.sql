-- uses: fact_player_activity, fact_activity_monthly, dim_game
WITH live AS (
    SELECT *, epoch_us(max(recorded_at) OVER ()) - epoch_us(recorded_at) AS age_us
    FROM fact_player_activity WHERE data_resolution = 'hourly'
), levels AS (
    SELECT steam_app_id, max(recorded_at) AS now_at, first(player_count ORDER BY age_us) AS now_players,
           max(IF(age_us < 24 * 3600e6, player_count, NULL)) AS peak_24h,
           avg(IF(age_us < 168 * 3600e6, player_count, NULL)) AS avg_7d
    FROM live GROUP BY 1
), newest AS (
    FROM fact_activity_monthly QUALIFY activity_month = max(activity_month) OVER ()
)
SELECT levels.*, activity_month AS last_month, avg_players AS last_month_avg,
       avg_7d / nullif(avg_players, 0) - 1 AS vs_last_month,
       (date_trunc('month', release_date) IN (SELECT activity_month FROM newest)) IS TRUE
           AS launched_in_month,
       (sum(now_players) OVER ())::BIGINT AS total_now_players
FROM levels JOIN dim_game USING (steam_app_id) LEFT JOIN newest USING (steam_app_id)
