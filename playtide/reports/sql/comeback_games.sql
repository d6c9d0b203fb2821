-- uses: lifecycle_recovery
WITH recovered AS (
    SELECT *, count(*) OVER () AS comeback_games,
           count(*) FILTER (latest_vs_launch_peak >= 1) OVER () AS back_at_peak
    FROM lifecycle_recovery WHERE has_recovery
)
SELECT steam_app_id, unnest(['lowest', 'latest']) AS point,
       unnest([lowest_after_launch_players, latest_avg_players]) AS players,
       unnest([lowest_vs_launch_peak, latest_vs_launch_peak]) AS vs_peak, comeback_games, back_at_peak
FROM recovered
