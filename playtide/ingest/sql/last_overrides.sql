-- uses: stage_overrides
SELECT DISTINCT ON (steam_app_id, lower(trim(source)))
       steam_app_id, lower(trim(source)) AS at_source, status, nullif(source_game_id, '') AS id,
       (status IN ('matched_manual', 'matched_imported')) IS TRUE AS is_match
FROM stage_overrides ORDER BY entry_no DESC
