-- uses: archive_figures
SELECT steam_app_id, activity_month, avg_players, peak_players, gain, gain_percent,
       gain_text = '-' AS is_first_tracked_month
FROM archive_figures
