-- uses: clean_episodes
WITH depths AS (
    SELECT depth_bucket, bucket_order,
           count(lift_during) AS n_discounts, count(DISTINCT steam_app_id) AS n_games,
           median(lift_during) AS median_lift_during, avg(lift_during) AS mean_lift_during
    FROM (VALUES ('under_50', 1), ('50_to_74', 2), ('75_or_more', 3)) t(depth_bucket, bucket_order)
    LEFT JOIN clean_episodes
        ON bucket_order = CASE WHEN max_discount_pct < 50 THEN 1 WHEN max_discount_pct < 75 THEN 2 ELSE 3 END
    GROUP BY ALL
)
SELECT *, n_discounts < 10 AS few_cases,
       (SELECT median_lift_during FROM depths WHERE bucket_order = 3)
           - (SELECT max(median_lift_during) FROM depths WHERE bucket_order < 3) > 0.1 AS depth_matters
FROM depths
