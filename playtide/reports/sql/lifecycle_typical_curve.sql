-- uses: lifecycle_curve
SELECT month_index, median(vs_launch_peak) AS median_vs_launch_peak, count(*) AS n_games,
       median(IF(month_index >= 4 AND month_index <= 18, median(vs_launch_peak), NULL)) OVER ()
           AS plateau_vs_launch_peak,
       list_unique(flatten(list(list(steam_app_id)) OVER ()))::BIGINT AS n_games_total
FROM lifecycle_curve WHERE is_settled
GROUP BY month_index
