-- uses: stored_answers
WITH entries AS (
    SELECT *, json_extract(j, '$."' || steam_app_id || '"') AS entry,
           ((entry -> '$.success')::VARCHAR = 'true' AND json_type(entry, '$.data') = 'OBJECT') IS TRUE
               AS is_listed
    FROM stored_answers WHERE source = 'app_details'
)
SELECT run_at, steam_app_id, IF(is_listed, 'success', IF(is_object, 'skipped', 'error')) AS status,
       http_status, is_listed::INT AS rows_affected,
       IF(is_listed, entry ->> '$.data.name', NULL) AS name,
       IF(is_listed, entry ->> '$.data.release_date.date', NULL) AS release_date_raw
FROM entries
