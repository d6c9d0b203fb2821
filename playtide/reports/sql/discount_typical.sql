-- uses: clean_episodes
WITH lifts AS (
    SELECT steam_app_id, discount_group, unnest([1, 2, 3, 4]) AS phase_order,
           unnest(['before', 'during', 'first_week_after', 'weeks_2_4_after']) AS phase,
           unnest([0, lift_during, lift_post_early, lift_post_late]) AS lift
    FROM clean_episodes
    JOIN (VALUES ('all', 0, 1e10), ('75_or_more', 75, 1e10), ('under_50', 0, 49))
        t(discount_group, low, high) ON max_discount_pct BETWEEN low AND high
)
SELECT discount_group, phase, phase_order, median(lift) AS median_lift, avg(lift) AS mean_lift,
       count(*) AS n_discounts, count(DISTINCT steam_app_id) AS n_games
FROM lifts GROUP BY ALL
