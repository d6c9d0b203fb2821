-- uses: tracked_games_load
SELECT DISTINCT ON (source, run_at, steam_app_id, IF(source = 'reviews', page_no, 0))
       r.*, game_name, IF(http_status = 200, try_cast(body AS JSON), NULL) AS j,
       (json_type(j) = 'OBJECT') IS TRUE AS is_object, (json_type(j) = 'ARRAY') IS TRUE AS is_array
FROM api_responses r JOIN tracked_games_load USING (steam_app_id)
WHERE is_active
ORDER BY response_id DESC
