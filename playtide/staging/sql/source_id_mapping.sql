-- uses: stage_overrides, resolve_source_ids
WITH by_hand AS (
    SELECT DISTINCT ON (steam_app_id, lower(source))
           steam_app_id, lower(source) AS source, nullif(source_game_id, '') AS source_game_id,
           status, true AS is_manual_override, NULL::TIMESTAMPTZ AS resolved_at
    FROM stage_overrides WHERE source IS NOT NULL ORDER BY entry_no DESC
), looked_up AS (
    SELECT DISTINCT ON (steam_app_id) steam_app_id, 'itad' AS source, itad_game_id, status, false, run_at
    FROM resolve_source_ids WHERE status != 'error' ORDER BY run_at DESC
)
SELECT * FROM by_hand
UNION ALL
SELECT * FROM looked_up ANTI JOIN by_hand USING (steam_app_id, source)
