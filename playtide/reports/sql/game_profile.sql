-- uses: dim_game, game_lifecycle, activity_health, fact_activity_monthly, fact_reviews
WITH months AS (
    SELECT steam_app_id,
           first(activity_month ORDER BY avg_players DESC, activity_month)
               FILTER (avg_players IS NOT NULL) AS best_month,
           max(avg_players) AS best_month_avg, max(activity_month) AS latest_month,
           arg_max(avg_players, activity_month) AS latest_month_avg
    FROM fact_activity_monthly GROUP BY 1
), votes AS (
    SELECT steam_app_id, count(*) AS n,
           count(*) FILTER (voted_up) / nullif(count(voted_up), 0) AS positive_share
    FROM fact_reviews GROUP BY 1
)
SELECT steam_app_id, name, release_date, lifecycle_pattern, health_class, best_month, best_month_avg,
       latest_month, latest_month_avg, latest_month_avg / nullif(best_month_avg, 0) AS latest_vs_best,
       ifnull(n, 0) AS n_reviews, positive_share
FROM dim_game
JOIN game_lifecycle USING (steam_app_id) JOIN activity_health USING (steam_app_id)
LEFT JOIN months USING (steam_app_id) LEFT JOIN votes USING (steam_app_id)
