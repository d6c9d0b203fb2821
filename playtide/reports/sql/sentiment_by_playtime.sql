-- uses: fact_reviews
WITH buckets AS (
    SELECT steam_app_id,
           (5 - len([top FOR top IN [120, 600, 3000, 12000] IF playtime_at_review_minutes < top]))::INT
               AS bucket_order,
           count(*) AS reviews, count(*) FILTER (voted_up) AS up, count(voted_up) AS votes
    FROM fact_reviews GROUP BY 1, 2 HAVING count(*) >= 20
), ends AS (
    SELECT steam_app_id, arg_min(b, bucket_order) AS low, arg_max(b, bucket_order) AS high
    FROM buckets b GROUP BY 1
)
SELECT steam_app_id,
       ['under_2h', '2_to_10h', '10_to_50h', '50_to_200h', '200h_plus'][bucket_order] AS bucket,
       bucket_order, reviews, up / nullif(votes, 0) AS positive_share,
       IF(20 * (high.up * low.votes - low.up * high.votes) > low.votes * high.votes, 'more',
          IF(20 * (low.up * high.votes - high.up * low.votes) > low.votes * high.votes, 'less',
             'same')) AS tendency
FROM buckets JOIN ends USING (steam_app_id)
