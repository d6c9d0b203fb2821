SELECT DISTINCT ON (checked_at) checked_at, newest_file, newest_at,
       (epoch_us(checked_at) - epoch_us(newest_at)) / 3600e6 AS age_hours,
       IF(newest_file IS NULL, 'missing', IF(age_hours <= 3, 'fresh', 'stale')) AS status
FROM generate_series(TIMESTAMPTZ '2026-09-24 00:00:00+00', TIMESTAMPTZ '2026-10-05 12:00:00+00',
                     INTERVAL 1 HOUR) t(checked_at)
LEFT JOIN (SELECT source_file AS newest_file, max(recorded_at) AS newest_at
           FROM hourly_readings GROUP BY 1)
    ON newest_at <= checked_at AND checked_at::DATE - newest_at::DATE <= 1
ORDER BY newest_at DESC, newest_file DESC
