-- uses: stored_answers, last_overrides, tracked_games_load
WITH wanted AS (
    SELECT run_at, steam_app_id, id
    FROM (SELECT DISTINCT run_at FROM api_responses WHERE source = 'critic_reviews'),
         last_overrides JOIN tracked_games_load USING (steam_app_id)
    WHERE is_active AND at_source = 'opencritic' AND is_match
)
SELECT run_at, steam_app_id, id AS opencritic_id, IF(is_array, 'success', 'error') AS status,
       http_status, IF(is_array, json_array_length(j), 0)::BIGINT AS review_count
FROM wanted
LEFT JOIN (FROM stored_answers WHERE source = 'critic_reviews') USING (run_at, steam_app_id)
