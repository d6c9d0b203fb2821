-- uses: dim_game, stage_monthly_scrape, stage_monthly_archive, stage_overrides, stage_app_list
-- uses: fact_price_snapshot, fact_activity_daily, fact_critic_review, fact_reviews
WITH counted(rule_name, failures) AS (
    SELECT 'game_name_filled', count(*) - count(name) FROM dim_game
    UNION ALL SELECT 'scrape_month_filled', count(*) - count(activity_month) FROM stage_monthly_scrape
    UNION ALL SELECT 'price_filled', count(*) - count(price_amount) FROM fact_price_snapshot
    UNION ALL SELECT 'override_id_filled', count(*) - count(nullif(source_game_id, ''))
    FROM stage_overrides WHERE status IN ('matched_manual', 'matched_imported')
    UNION ALL SELECT 'app_list_unique', count(*)
    FROM (SELECT 1 FROM stage_app_list GROUP BY steam_app_id HAVING count(*) > 1)
    UNION ALL SELECT 'archive_month_unique', count(*)
    FROM (SELECT 1 FROM stage_monthly_archive GROUP BY steam_app_id, activity_month HAVING count(*) > 1)
    UNION ALL SELECT 'activity_day_unique', count(*) - count(DISTINCT activity_day_key)
    FROM fact_activity_daily
    UNION ALL SELECT 'context_accepted', count(*) FROM tracked_games
    WHERE steam_release_context NOT IN ('later_steam_release', 'rerelease')
    UNION ALL SELECT 'critic_score_range', count(*) FROM fact_critic_review WHERE abs(np_score - 50) > 50
    UNION ALL SELECT 'positivity_range', count(*) FROM dim_game WHERE abs(review_positivity_pct - 50) > 50
    UNION ALL SELECT 'review_game_known', count(*) FROM fact_reviews ANTI JOIN dim_game USING (game_key)
    UNION ALL SELECT 'tracked_game_known', count(*)
    FROM tracked_games ANTI JOIN dim_game USING (steam_app_id)
)
SELECT rule_name, IF(rule_name = 'tracked_game_known', 'warn', 'error') AS severity, failures,
       IF(failures = 0, 'pass', replace(severity, 'error', 'fail')) AS status
FROM counted
