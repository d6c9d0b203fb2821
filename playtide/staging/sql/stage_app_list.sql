SELECT appid AS steam_app_id, name AS app_name
FROM app_list
WHERE appid IS NOT NULL AND regexp_matches(name, '[^ ]')
