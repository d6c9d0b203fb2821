WITH newest AS (
    SELECT DISTINCT ON (steam_app_id) steam_app_id, fetched_at_utc, try_cast(data AS JSON) AS j
    FROM detail_fetches WHERE data IS NOT NULL
    ORDER BY fetched_at_utc DESC, source_file DESC
)
SELECT steam_app_id,
       j ->> '$.name' AS name,
       j ->> '$.type' AS app_type,
       try_cast(j ->> '$.is_free' AS BOOLEAN) AS is_free,
       j ->> '$.short_description' AS short_description,
       j ->> '$.header_image' AS header_image_url,
       j ->> '$.release_date.date' AS release_date_raw,
       try_cast(j ->> '$.release_date.coming_soon' AS BOOLEAN) AS coming_soon,
       try_cast(regexp_extract(j ->> '$.metacritic.score', '^-?\d+$') AS INT) AS metacritic_score,
       try_cast(j ->> '$.platforms.windows' AS BOOLEAN) AS platform_windows,
       try_cast(j ->> '$.platforms.mac' AS BOOLEAN) AS platform_mac,
       try_cast(j ->> '$.platforms.linux' AS BOOLEAN) AS platform_linux,
       try_cast(regexp_extract(j ->> '$.recommendations.total', '^-?\d+$') AS INT)
           AS total_recommendations,
       list_aggregate(j ->> '$.developers[*]', 'string_agg', ', ') AS developers,
       list_aggregate(j ->> '$.publishers[*]', 'string_agg', ', ') AS publishers,
       list_aggregate(j ->> '$.genres[*].description', 'string_agg', ', ') AS steam_genres,
       fetched_at_utc
FROM newest
