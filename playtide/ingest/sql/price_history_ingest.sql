-- uses: stored_answers, resolve_source_ids
SELECT run_at, steam_app_id, itad_game_id, IF(is_array, 'success', 'error') AS status, a.http_status,
       IF(is_array, json_array_length(j), 0)::BIGINT AS total_records,
       ifnull(list_unique(j ->> '$[*].shop.id'), 0)::BIGINT AS shops,
       list_max([try_cast(t AS TIMESTAMPTZ) FOR t IN j ->> '$[*].timestamp']) AS last_observed_at
FROM stored_answers a JOIN resolve_source_ids USING (run_at, steam_app_id)
WHERE source = 'price_history' AND is_matched
