-- uses: games_missing_sources
SELECT missing, count(steam_app_id) AS games, string_agg(name, ', ' ORDER BY name) AS names
FROM unnest(['monthly', 'prices']) t(missing) LEFT JOIN games_missing_sources USING (missing)
GROUP BY 1
