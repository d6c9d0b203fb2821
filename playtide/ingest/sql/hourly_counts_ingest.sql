-- uses: stored_answers
SELECT run_at AS recorded_at, steam_app_id, game_name,
       try_cast(regexp_extract(j ->> '$.response.player_count', '^-?\d+$') AS BIGINT) AS player_count,
       IF(is_object, 'success', 'failed') AS status, http_status, is_object::INT AS rows_affected,
       IF(is_object, run_at::DATE, NULL) AS landed_date
FROM stored_answers WHERE source = 'player_count'
