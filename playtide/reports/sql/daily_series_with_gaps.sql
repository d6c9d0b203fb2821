-- uses: complete_fine_days
WITH calendar AS (
    SELECT steam_app_id, max(activity_date) - min(activity_date) + 1 - count(*) AS missing_days,
           unnest(generate_series(min(activity_date), max(activity_date), INTERVAL 1 DAY))::DATE
               AS activity_date
    FROM complete_fine_days GROUP BY 1
)
SELECT steam_app_id, activity_date, avg_players, peak_players, avg_players IS NULL AS is_missing,
       missing_days
FROM calendar LEFT JOIN complete_fine_days USING (steam_app_id, activity_date)
