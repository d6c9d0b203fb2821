SELECT steam_app_id, md5(steam_app_id::VARCHAR) AS game_key
FROM tracked_games
WHERE steam_app_id IN (SELECT steam_app_id FROM detail_fetches WHERE data IS NOT NULL)
