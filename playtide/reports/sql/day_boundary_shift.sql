-- uses: anomaly_scores, fact_player_activity
WITH local_days AS (
    SELECT steam_app_id, timezone('Europe/Berlin', recorded_at)::DATE AS activity_date, player_count
    FROM fact_player_activity WHERE data_resolution = '5min'
), compared AS (
    SELECT steam_app_id, activity_date, avg_players AS utc_avg_players,
           count(player_count) AS local_readings, avg(player_count) AS local_avg_players
    FROM anomaly_scores LEFT JOIN local_days USING (steam_app_id, activity_date)
    WHERE is_anomaly GROUP BY ALL
)
SELECT *, IF(local_readings < 230, NULL, abs(local_avg_players / utc_avg_players - 1)) AS shift,
       CASE WHEN shift IS NULL THEN 'too_few_readings'
            WHEN shift < 0.02 THEN 'under_2pct'
            WHEN shift <= 0.1 THEN '2_to_10pct'
            ELSE 'over_10pct' END AS band
FROM compared
