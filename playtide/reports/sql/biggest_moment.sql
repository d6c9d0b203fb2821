-- uses: market_anomalies
SELECT DISTINCT ON (steam_app_id) steam_app_id, activity_date, direction, avg_players,
       baseline_players, avg_players / baseline_players AS vs_baseline
FROM market_anomalies WHERE games_flagged_same_day < 3
ORDER BY greatest(avg_players / baseline_players, baseline_players / avg_players) DESC, activity_date
