-- uses: day_boundary_shift
SELECT band, count(activity_date) AS flags, max(shift) AS max_shift
FROM unnest(['under_2pct', '2_to_10pct', 'over_10pct', 'too_few_readings']) t(band)
LEFT JOIN day_boundary_shift USING (band)
GROUP BY 1
