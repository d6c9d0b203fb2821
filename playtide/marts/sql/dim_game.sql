-- uses: tracked_scope, stage_app_details, stage_app_list, stage_review_summary
SELECT steam_app_id, game_key,
       coalesce(d.name, (SELECT min(app_name) FROM stage_app_list l
                         WHERE l.steam_app_id = d.steam_app_id)) AS name,
       app_type, is_free, short_description, header_image_url,
       try_strptime(regexp_extract(release_date_raw, '^\d\d? [A-Za-z]{3}, \d{4}$'), '%d %b, %Y')::DATE
           AS release_date,
       release_date_raw, coming_soon, metacritic_score, platform_windows, platform_mac,
       platform_linux, total_recommendations, developers, publishers, steam_genres,
       fetched_at_utc AS details_fetched_at, total_positive AS review_total_positive,
       total_negative AS review_total_negative, total_reviews AS review_total_count, review_score,
       review_score_desc, positivity_pct AS review_positivity_pct, steam_release_context,
       context_note AS steam_release_context_note
FROM stage_app_details d
JOIN tracked_scope USING (steam_app_id)
JOIN tracked_games USING (steam_app_id)
LEFT JOIN stage_review_summary USING (steam_app_id)
