-- uses: price_records
WITH newest AS (
    SELECT DISTINCT ON (steam_app_id) steam_app_id, source_file AS newest_file
    FROM price_fetches
    ORDER BY fetched_at_utc DESC, source_file DESC
),
known AS (SELECT DISTINCT steam_app_id, itad_game_id, shop_id, observed_at FROM price_records),
vanished AS (
    FROM known
    EXCEPT
    SELECT steam_app_id, itad_game_id, shop_id, observed_at
    FROM price_records JOIN newest USING (steam_app_id)
    WHERE source_file = newest_file
)
SELECT
    steam_app_id,
    newest_file,
    (SELECT count(*) FROM known WHERE known.steam_app_id = newest.steam_app_id) AS known_changes,
    (SELECT count(*) FROM vanished WHERE vanished.steam_app_id = newest.steam_app_id) AS vanished_changes,
    (SELECT min(observed_at) FROM vanished WHERE vanished.steam_app_id = newest.steam_app_id) AS oldest_vanished
FROM newest
