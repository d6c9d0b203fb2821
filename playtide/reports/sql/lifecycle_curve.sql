-- uses: game_lifecycle, months_since_release
SELECT steam_app_id, month_index, activity_month, lifecycle_pattern,
       lifecycle_pattern != 'insufficient_history' AS is_settled, avg_players, launch_peak_avg,
       avg_players / nullif(launch_peak_avg, 0) AS vs_launch_peak
FROM months_since_release JOIN game_lifecycle USING (steam_app_id)
WHERE lifecycle_pattern IS NOT NULL AND month_index >= 0 AND month_index <= 24
