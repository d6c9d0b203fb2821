WITH numbers AS (
    SELECT *, [IF(isfinite(try_cast(t AS DOUBLE)), try_cast(t AS DOUBLE), NULL)
               FOR t IN [avg_players, peak_players, gain,
                         IF(source = 'steamcharts', replace(gain_pct, '%', ''), gain_pct)]] AS n
    FROM monthly_players WHERE steam_app_id IS NOT NULL
)
SELECT steam_app_id, source, month_label, fetched_at_utc, gain AS gain_text,
       n[1] AS avg_players, n[2] AS peak_players, n[3] AS gain, n[4] AS gain_percent
FROM numbers
