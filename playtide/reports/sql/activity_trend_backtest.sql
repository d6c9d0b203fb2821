-- uses: fact_activity_monthly
WITH known AS (
    SELECT *, max(activity_month) OVER () AS newest,
           date_diff('month', max(activity_month) OVER (), activity_month) + 14 AS x
    FROM fact_activity_monthly WHERE avg_players IS NOT NULL
), forecasts AS (
    SELECT *, unnest([12, 13, 14]) AS x
    FROM (SELECT steam_app_id, newest, count(*) AS training_months, avg(x) AS mean_x,
                 avg(ln(avg_players)) AS mean_y, covar_pop(ln(avg_players), x) / var_pop(x) AS slope,
                 last(avg_players ORDER BY x) AS naive_players
          FROM known WHERE avg_players > 0 AND x >= 0 AND x <= 11
          GROUP BY ALL HAVING count(*) >= 9)
)
SELECT steam_app_id, (f.newest + to_months(x::INT - 14))::DATE AS activity_month, training_months,
       exp(slope) - 1 AS trend_monthly_pct, exp(mean_y + slope * (x - mean_x)) AS predicted_players,
       naive_players, IF(avg_players > 0, avg_players, NULL) AS actual_players,
       abs(ln(predicted_players / actual_players)) AS abs_log_error,
       abs(ln(naive_players / actual_players)) AS naive_abs_log_error
FROM forecasts f LEFT JOIN known USING (steam_app_id, x)
