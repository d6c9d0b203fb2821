-- uses: stage_player_counts, price_records, stage_price_history, stage_reviews, stage_critic_reviews
-- uses: archive_figures, stage_monthly_scrape, stage_app_details, dim_game, fact_player_activity
-- uses: fact_price_snapshot, fact_reviews, fact_critic_review, fact_activity_monthly
WITH counts AS (
    SELECT player_count FROM hourly_readings UNION ALL SELECT player_count FROM backfill_readings
), months AS (
    SELECT steam_app_id, activity_month FROM archive_figures WHERE activity_month IS NOT NULL
    UNION ALL
    SELECT raw.steam_app_id, activity_month
    FROM monthly_players raw JOIN stage_monthly_scrape staged
        ON raw.steam_app_id = staged.steam_app_id AND lower(raw.month_label) = lower(staged.month_label)
    WHERE source = 'steamcharts' AND activity_month IS NOT NULL
), funnels(source_name, raw_rows, usable, winners, staged, kept) AS (
    SELECT 'readings', count(*), count(player_count), (SELECT count(*) FROM stage_player_counts), NULL,
           (SELECT count(*) FROM fact_player_activity)
    FROM counts
    UNION ALL
    SELECT 'prices', count(*), (SELECT count(*) FROM price_records),
           (SELECT count(*) FROM stage_price_history), NULL, (SELECT count(*) FROM fact_price_snapshot)
    FROM (SELECT unnest(records) FROM price_fetches)
    UNION ALL
    SELECT 'reviews', count(*), count(r.recommendationid), (SELECT count(*) FROM stage_reviews), NULL,
           (SELECT count(*) FROM fact_reviews)
    FROM (SELECT unnest(reviews) AS r FROM review_fetches)
    UNION ALL
    SELECT 'critic_reviews', count(*), count(r.review_id), count(DISTINCT r.review_id),
           (SELECT count(*) FROM stage_critic_reviews), (SELECT count(*) FROM fact_critic_review)
    FROM (SELECT unnest(reviews) AS r FROM critic_fetches)
    UNION ALL
    SELECT 'monthly', (SELECT count(*) FROM monthly_players), count(*),
           count(DISTINCT (steam_app_id, activity_month)), NULL,
           (SELECT count(*) FROM fact_activity_monthly)
    FROM months
    UNION ALL
    SELECT 'details', count(*), count(data), (SELECT count(*) FROM stage_app_details), NULL,
           (SELECT count(*) FROM dim_game)
    FROM detail_fetches
)
SELECT source_name, raw_rows, raw_rows - usable AS unusable, usable - winners AS superseded,
       ifnull(winners - staged, 0) AS filtered, winners - filtered - kept AS out_of_scope, kept
FROM funnels
