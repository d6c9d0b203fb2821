WITH newest AS (
    SELECT DISTINCT ON (r.review_id) *
    FROM (SELECT * EXCLUDE (reviews), unnest(reviews) AS r, generate_subscripts(reviews, 1) AS place
          FROM critic_fetches)
    ORDER BY fetched_at_utc DESC, source_file DESC, place
)
SELECT r.review_id, steam_app_id, opencritic_id, r.game.id AS oc_game_id, r.outlet.id AS outlet_id,
       r.outlet.name AS outlet_name, r.platforms[1].name AS platform_name, r.np_score,
       r.score AS raw_score, r.score_format.base AS score_base, r.median_at_review,
       try_cast(r.published_date AS TIMESTAMPTZ) AS published_at, fetched_at_utc
FROM newest
WHERE r.review_id IS NOT NULL AND r.language = 'en-us' AND r.np_score IS NOT NULL
