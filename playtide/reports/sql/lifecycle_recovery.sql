-- uses: game_lifecycle, months_since_release
WITH lives AS (
    SELECT steam_app_id, launch_peak_avg AS peak, count(*) AS months_observed,
           max(month_index) AS last_month_index, max(avg_players) AS alltime_peak_avg,
           first(month_index ORDER BY avg_players DESC, month_index) AS alltime_peak_month_index,
           last(avg_players ORDER BY month_index) AS latest_avg_players,
           list(avg_players ORDER BY month_index) FILTER (month_index > launch_peak_month_index) AS v,
           list(month_index ORDER BY month_index) FILTER (month_index > launch_peak_month_index) AS m
    FROM months_since_release JOIN game_lifecycle USING (steam_app_id)
    WHERE lifecycle_status = 'launch_observed' AND month_index >= 0 AND avg_players IS NOT NULL
    GROUP BY ALL
), slumps AS (
    SELECT *, [{'month': m[i], 'mean': (v[i - 2] + v[i - 1] + v[i]) / 3, 'low': list_min(v[1:i - 3])}
               FOR i IN range(4, len(v) + 1) IF list_min(v[1:i - 3]) <= peak / 2] AS after_slump
    FROM lives
)
SELECT * EXCLUDE (peak, v, m, after_slump),
       latest_avg_players / nullif(peak, 0) AS latest_vs_launch_peak,
       list_min(v) AS lowest_after_launch_players,
       list_min(v) / nullif(peak, 0) AS lowest_vs_launch_peak,
       list_max([s.mean / s.low FOR s IN after_slump IF s.low != 0]) AS max_recovery_ratio,
       list_min([s.month FOR s IN after_slump IF s.mean >= peak * 0.75]) AS first_recovery_month_index,
       first_recovery_month_index IS NOT NULL AS has_recovery,
       list_max([m[i] > 12 AND v[i] > peak FOR i IN range(1, len(v) + 1)]) AS has_new_high_after_year1
FROM slumps
