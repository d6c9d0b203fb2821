SELECT DISTINCT ON (steam_app_id, recorded_at) steam_app_id, recorded_at, player_count, data_resolution
FROM (SELECT steam_app_id, recorded_at, player_count, '5min' AS data_resolution, source_file
      FROM backfill_readings
      UNION ALL
      SELECT appid, recorded_at, player_count, 'hourly', source_file FROM hourly_readings)
WHERE player_count IS NOT NULL
ORDER BY data_resolution = '5min', source_file DESC, player_count DESC
