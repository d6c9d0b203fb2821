-- uses: tracked_scope, stage_reviews
SELECT steam_app_id, recommendation_id,
       md5(concat_ws('|', steam_app_id, recommendation_id)) AS review_key, game_key,
       r.* EXCLUDE (steam_app_id, recommendation_id)
FROM stage_reviews r JOIN tracked_scope USING (steam_app_id)
