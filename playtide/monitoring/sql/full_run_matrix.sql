-- uses: ingestion_daily
WITH days AS (
    SELECT activity_date, map(list(component), list(games_succeeded || ' / ' || games_attempted)) AS m,
           sum(games_attempted - games_succeeded)::BIGINT AS games_missing
    FROM ingestion_daily WHERE component != 'hourly_player_counts' AND games_attempted > 0
    GROUP BY 1 HAVING count(*) = 4
)
SELECT activity_date, m['prices'] AS prices, m['app_details'] AS app_details, m['reviews'] AS reviews,
       m['steamcharts_monthly'] AS steamcharts_monthly, games_missing,
       IF(games_missing > 0, 'partial', 'success') AS status
FROM days
