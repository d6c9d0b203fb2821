WITH entries AS (
    SELECT steam_app_id, (generate_subscripts(overrides, 1) - 1)::INT AS entry_no,
           unnest(overrides) AS entry
    FROM tracked_games
)
SELECT steam_app_id, entry_no, entry.source, entry.source_game_id, entry.status, entry.note,
       CASE WHEN (entry.source IN ('itad', 'opencritic')) IS NOT TRUE THEN 'unknown_source'
            WHEN (entry.status IN ('matched_manual', 'matched_imported', 'no_coverage')) IS NOT TRUE
                THEN 'unknown_status'
            WHEN entry.status != 'no_coverage' AND (entry.source_game_id != '') IS NOT TRUE
                THEN 'match_without_id'
            WHEN entry_no > min(entry_no) OVER (PARTITION BY steam_app_id, entry.source)
                THEN 'repeated_source' END AS problem
FROM entries
