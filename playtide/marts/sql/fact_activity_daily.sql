-- uses: fact_player_activity
WITH days AS (
    SELECT steam_app_id, recorded_at::DATE AS activity_date, data_resolution, game_key,
           list(player_count) AS counts, IF(data_resolution = '5min', 288, 24) AS expected
    FROM fact_player_activity GROUP BY ALL
)
SELECT steam_app_id, activity_date, data_resolution,
       md5(concat_ws('|', steam_app_id, activity_date)) AS activity_day_key, game_key,
       list_sum(counts) / len(counts) AS avg_players, list_max(counts) AS peak_players,
       list_min(counts) AS min_players, len(counts) AS observation_count,
       expected AS expected_observations,
       ((20000 * len(counts) + expected) // (2 * expected)) / 10000 AS completeness_ratio,
       5 * len(counts) >= 4 * expected AS is_complete_day
FROM days
