-- uses: activity_health, fact_activity_monthly
SELECT steam_app_id, activity_month, health_class, avg_players, start_level_3m,
       avg_players / start_level_3m AS vs_start, current_level_3m - start_level_3m AS change_players
FROM fact_activity_monthly JOIN activity_health USING (steam_app_id)
WHERE start_level_3m > 0 AND activity_month >= window_start AND activity_month <= window_end
