-- uses: tracked_scope, stage_player_counts
SELECT steam_app_id, recorded_at, md5(concat_ws('|', steam_app_id, recorded_at)) AS activity_key,
       game_key, player_count, data_resolution
FROM stage_player_counts JOIN tracked_scope USING (steam_app_id)
