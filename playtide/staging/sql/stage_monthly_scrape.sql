-- uses: monthly_figures
WITH calendar AS (
    SELECT m::DATE AS activity_month, lower(strftime(m, '%B %Y')) AS label
    FROM range(DATE '1900-01-01', DATE '2200-01-01', INTERVAL 1 MONTH) t(m)
)
SELECT DISTINCT ON (steam_app_id, activity_month)
       steam_app_id, activity_month, month_label, avg_players, gain, gain_percent, peak_players,
       fetched_at_utc
FROM monthly_figures LEFT JOIN calendar ON label = lower(month_label)
WHERE source = 'steamcharts' AND month_label != 'Last 30 Days'
ORDER BY fetched_at_utc DESC, avg_players DESC, peak_players DESC, gain DESC, gain_percent DESC,
         month_label
