-- uses: dim_game, stage_monthly_scrape, stage_monthly_archive, stage_overrides, stage_app_list
-- uses: fact_price_snapshot, fact_activity_daily, fact_critic_review, fact_reviews
WITH offenders(rule_name, steam_app_id) AS (
    SELECT 'game_name_filled', steam_app_id FROM dim_game WHERE name IS NULL
    UNION ALL SELECT 'scrape_month_filled', steam_app_id
    FROM stage_monthly_scrape WHERE activity_month IS NULL
    UNION ALL SELECT 'price_filled', steam_app_id FROM fact_price_snapshot WHERE price_amount IS NULL
    UNION ALL SELECT 'override_id_filled', steam_app_id FROM stage_overrides
    WHERE status IN ('matched_manual', 'matched_imported') AND ifnull(source_game_id, '') = ''
    UNION ALL SELECT 'app_list_unique', steam_app_id
    FROM stage_app_list GROUP BY steam_app_id HAVING count(*) > 1
    UNION ALL SELECT 'archive_month_unique', steam_app_id
    FROM stage_monthly_archive GROUP BY steam_app_id, activity_month HAVING count(*) > 1
    UNION ALL SELECT 'activity_day_unique', steam_app_id
    FROM fact_activity_daily GROUP BY steam_app_id, activity_date HAVING count(*) > 1
    UNION ALL SELECT 'context_accepted', steam_app_id FROM tracked_games
    WHERE steam_release_context NOT IN ('later_steam_release', 'rerelease')
    UNION ALL SELECT 'critic_score_range', steam_app_id FROM fact_critic_review WHERE abs(np_score - 50) > 50
    UNION ALL SELECT 'positivity_range', steam_app_id FROM dim_game WHERE abs(review_positivity_pct - 50) > 50
    UNION ALL SELECT 'review_game_known', steam_app_id FROM fact_reviews ANTI JOIN dim_game USING (game_key)
    UNION ALL SELECT 'tracked_game_known', steam_app_id
    FROM tracked_games ANTI JOIN dim_game USING (steam_app_id)
)
SELECT rule_name, steam_app_id, count(*) AS failures FROM offenders GROUP BY ALL
