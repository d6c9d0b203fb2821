-- uses: stored_answers, last_overrides, tracked_games_load
WITH wanted AS (
    SELECT DISTINCT run_at, g.steam_app_id
    FROM (SELECT DISTINCT run_at FROM api_responses WHERE source = 'id_lookup'), tracked_games_load g
    WHERE is_active
), by_hand AS (
    FROM last_overrides WHERE at_source = 'itad'
), looked_up AS (
    SELECT run_at, steam_app_id, http_status,
           IF(is_object IS NOT TRUE, 'error',
              IF((j -> '$.found')::VARCHAR = 'true',
                 IF((j ->> '$.game.id') IS NULL, 'error', 'matched_auto'), 'not_found')) AS status,
           IF(status = 'matched_auto', j -> '$.game', NULL) AS game
    FROM wanted ANTI JOIN by_hand USING (steam_app_id)
    LEFT JOIN (FROM stored_answers WHERE source = 'id_lookup') USING (run_at, steam_app_id)
)
SELECT run_at, steam_app_id, status, status = 'matched_auto' AS is_matched,
       game ->> 'id' AS itad_game_id, game ->> 'slug' AS itad_slug, game ->> 'title' AS itad_title,
       http_status
FROM looked_up
UNION ALL
SELECT run_at, steam_app_id, status, is_match OR (status = 'matched_auto') IS TRUE,
       IF(is_match, id, NULL), NULL, NULL, NULL
FROM wanted JOIN by_hand USING (steam_app_id)
