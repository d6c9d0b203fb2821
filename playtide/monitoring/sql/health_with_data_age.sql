-- uses: component_health, source_freshness
SELECT component, health_status, last_status, last_success_at, hours_since_last_success, ok_hours,
       CASE component WHEN 'hourly_player_counts' THEN 1 ELSE 24 END AS expected_interval_hours,
       latest_data_at AS latest_data_in_warehouse_at,
       date_diff('microsecond', latest_data_at, checked_at) / 3600e6 AS data_age_hours, checked_at
FROM (SELECT *, TIMESTAMPTZ '2026-10-05 12:00:00+00' AS checked_at FROM component_health)
LEFT JOIN source_freshness USING (component)
