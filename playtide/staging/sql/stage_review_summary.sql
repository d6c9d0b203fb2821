WITH newest AS (
    SELECT DISTINCT ON (steam_app_id) steam_app_id, fetched_at, query_summary.*
    FROM review_fetches ORDER BY fetched_at DESC, source_file DESC
)
SELECT *,
       ((20000::BIGINT * total_positive + total_reviews) // nullif(2::BIGINT * total_reviews, 0)) / 100
           AS positivity_pct
FROM newest
