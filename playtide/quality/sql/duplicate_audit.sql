-- uses: price_records
WITH copies(source_name, key, value) AS (
    SELECT 'readings', [steam_app_id::VARCHAR, recorded_at::VARCHAR], json_array(player_count)
    FROM backfill_readings
    UNION ALL SELECT 'readings', [appid::VARCHAR, recorded_at::VARCHAR], json_array(player_count)
    FROM hourly_readings
    UNION ALL SELECT 'prices', [itad_game_id, shop_id::VARCHAR, observed_at::VARCHAR],
                     json_array(price_amount, discount_pct)
    FROM price_records
    UNION ALL SELECT 'reviews', [steam_app_id::VARCHAR, r.recommendationid],
                     json_array(r.timestamp_updated, r.voted_up, r.votes_up, r.playtime_forever)
    FROM (SELECT steam_app_id, unnest(reviews) AS r FROM review_fetches)
    UNION ALL SELECT 'critic_reviews', [r.review_id], json_array(r.np_score)
    FROM (SELECT unnest(reviews) AS r FROM critic_fetches)
    UNION ALL SELECT 'monthly', [steam_app_id::VARCHAR, source, month_label],
                     json_array(avg_players, peak_players)
    FROM monthly_players
    UNION ALL SELECT 'details', [steam_app_id::VARCHAR], json_array(data) FROM detail_fetches
), keys AS (
    SELECT source_name, key, count(*) AS n, count(DISTINCT value::VARCHAR) AS versions
    FROM copies WHERE list_count(key) = len(key) GROUP BY ALL
)
SELECT source_name, ifnull(sum(n), 0)::BIGINT AS row_count, count(n) AS distinct_keys,
       row_count - distinct_keys AS repeats, count(*) FILTER (versions > 1) AS conflicting_keys
FROM unnest(['readings', 'prices', 'reviews', 'critic_reviews', 'monthly', 'details']) t(source_name)
LEFT JOIN keys USING (source_name)
GROUP BY 1
