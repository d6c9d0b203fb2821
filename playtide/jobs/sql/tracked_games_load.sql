-- uses: stage_overrides
SELECT g.steam_app_id, g.game_name,
       g.is_active IS NULL OR regexp_full_match(g.is_active, '(?i)(\s*(true|1|yes)\s*)?') AS is_active,
       g.steam_release_context,
       count(o.entry_no)::INT AS override_count,
       count(o.problem)::INT AS bad_overrides
FROM tracked_games g LEFT JOIN stage_overrides o USING (steam_app_id)
GROUP BY ALL
