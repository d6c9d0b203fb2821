-- uses: stored_answers
WITH pages AS (
    SELECT *, ifnull(json_array_length(j, '$.reviews'), 0) AS n,
           n = 0 OR sum(n) OVER in_order >= 1000
               OR (j ->> '$.cursor') IS NOT DISTINCT FROM lag(j ->> '$.cursor', 1, '*') OVER in_order
               AS stops
    FROM stored_answers WHERE source = 'reviews'
    WINDOW in_order AS (PARTITION BY run_at, steam_app_id ORDER BY page_no)
), runs AS (
    SELECT run_at, steam_app_id, count(*) AS pages_read,
           bool_and(is_object) AND first(n > 0 AND (j ->> '$.success') = '1' ORDER BY page_no) AS is_good,
           flatten(list(j -> '$.reviews[*]' ORDER BY page_no))[1:1000] AS sample,
           first(j -> '$.query_summary' ORDER BY page_no)
               FILTER (len(json_keys(j, '$.query_summary')) > 0) AS summary
    FROM (FROM pages QUALIFY (page_no > min(page_no) FILTER (stops)
                                  OVER (PARTITION BY run_at, steam_app_id)) IS NOT TRUE)
    GROUP BY ALL
), measured AS (
    SELECT run_at, steam_app_id, pages_read, len(sample) AS review_count,
           list_unique([r ->> '$.recommendationid' FOR r IN sample])::BIGINT AS distinct_reviews,
           ifnull(list_sum([(r ->> '$.author.playtime_at_review')::BIGINT FOR r IN sample]), 0)::BIGINT
               AS playtime_sum,
           (summary ->> '$.total_reviews')::BIGINT AS total_reviews
    FROM runs WHERE is_good
)
SELECT run_at, steam_app_id, IF(is_good, 'success', 'error') AS status,
       measured.* EXCLUDE (run_at, steam_app_id)
FROM runs LEFT JOIN measured USING (run_at, steam_app_id)
