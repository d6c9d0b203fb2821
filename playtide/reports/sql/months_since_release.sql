-- uses: dim_game, fact_activity_monthly
SELECT steam_app_id, activity_month, avg_players,
       (12 * (year(activity_month) - year(release_date))
        + month(activity_month) - month(release_date))::INT AS month_index
FROM fact_activity_monthly JOIN dim_game USING (steam_app_id)
