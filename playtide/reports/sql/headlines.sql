-- uses: warehouse_profile, lifecycle_typical_curve, lifecycle_recovery, activity_health
-- uses: discount_typical, discount_outcome_shares, anomaly_kinds, surge_rates
SELECT
    games,
    price_changes,
    reviews,
    readings,
    coalesce((SELECT DISTINCT n_games_total FROM lifecycle_typical_curve), 0) AS settled_games,
    (SELECT median_vs_launch_peak FROM lifecycle_typical_curve WHERE month_index = 3) AS retention_month_3,
    (SELECT DISTINCT plateau_vs_launch_peak FROM lifecycle_typical_curve) AS retention_plateau,
    (SELECT count(*) FROM lifecycle_recovery WHERE has_recovery) AS comeback_games,
    (SELECT count(*) FROM lifecycle_recovery WHERE has_recovery AND latest_vs_launch_peak >= 1) AS back_at_peak,
    (SELECT count(*) FROM activity_health WHERE health_class = 'growing') AS growing_games,
    (SELECT count(*) FROM activity_health WHERE health_class = 'stable') AS stable_games,
    (SELECT count(*) FROM activity_health WHERE health_class = 'volatile') AS volatile_games,
    (SELECT count(*) FROM activity_health WHERE health_class = 'declining') AS declining_games,
    coalesce(during.n_discounts, 0) AS clean_discounts,
    during.median_lift AS lift_during,
    later.median_lift AS lift_weeks_2_4,
    (SELECT share FROM discount_outcome_shares WHERE sale_outcome = 'elevated_after') AS stayed_higher_share,
    (SELECT flags FROM anomaly_kinds WHERE kind = 'surge') AS surges,
    (SELECT flags FROM anomaly_kinds WHERE kind = 'drop') AS drops,
    (SELECT dates FROM anomaly_kinds WHERE kind = 'market_wide') AS market_wide_dates,
    (SELECT DISTINCT deep_to_none_ratio FROM surge_rates) AS surge_ratio
FROM warehouse_profile
LEFT JOIN (FROM discount_typical WHERE discount_group = 'all' AND phase = 'during') AS during ON true
LEFT JOIN (FROM discount_typical WHERE discount_group = 'all' AND phase = 'weeks_2_4_after') AS later ON true
