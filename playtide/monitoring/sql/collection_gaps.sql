-- uses: fact_player_activity
WITH instants AS (
    SELECT 'game' AS gap_scope, steam_app_id, recorded_at AS gap_start
    FROM fact_player_activity WHERE data_resolution = 'hourly'
    UNION
    SELECT 'feed', NULL, date_trunc('hour', recorded_at)
    FROM fact_player_activity WHERE data_resolution = 'hourly'
), pauses AS (
    SELECT *, lead(gap_start) OVER (PARTITION BY steam_app_id ORDER BY gap_start) AS gap_end,
           (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours
    FROM instants
)
SELECT *, gap_start = first(gap_start) OVER (PARTITION BY steam_app_id ORDER BY -gap_hours, gap_start)
              AS is_longest
FROM pauses WHERE gap_hours > 3
