-- uses: tracked_scope, stage_critic_reviews
SELECT review_id, md5(concat_ws('|', review_id, steam_app_id)) AS critic_review_key, game_key,
       r.* EXCLUDE (review_id)
FROM stage_critic_reviews r JOIN tracked_scope USING (steam_app_id)
