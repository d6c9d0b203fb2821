-- uses: stage_monthly_scrape, stage_monthly_archive
WITH archive AS (
    SELECT steam_app_id, activity_month, max(avg_players) AS avg_players
    FROM stage_monthly_archive GROUP BY ALL
)
SELECT steam_app_id,
       count(*) - count(a.steam_app_id) AS scrape_only_months,
       count(*) - count(s.steam_app_id) AS archive_only_months,
       count(s.steam_app_id = a.steam_app_id) AS shared_months,
       count(s.avg_players = a.avg_players) AS compared_months,
       count(*) FILTER (s.avg_players != a.avg_players) AS differing_months,
       max(abs(s.avg_players - a.avg_players)) AS max_abs_difference
FROM stage_monthly_scrape s FULL JOIN archive a USING (steam_app_id, activity_month)
WHERE activity_month IS NOT NULL
GROUP BY 1
