SELECT DISTINCT ON (steam_app_id, r.recommendationid)
       steam_app_id, r.recommendationid AS recommendation_id,
       to_timestamp(r.timestamp_created) AS review_created_at,
       to_timestamp(r.timestamp_updated) AS review_updated_at,
       r.voted_up, r.votes_up, try_cast(r.weighted_vote_score AS FLOAT) AS weighted_vote_score,
       r.steam_purchase, r.received_for_free, r.written_during_early_access,
       r.playtime_at_review AS playtime_at_review_minutes,
       r.playtime_forever AS playtime_forever_minutes
FROM (SELECT * EXCLUDE (reviews), unnest(reviews) AS r, generate_subscripts(reviews, 1) AS place
      FROM review_fetches)
WHERE r.recommendationid IS NOT NULL
ORDER BY fetched_at DESC, r.timestamp_updated DESC, r.playtime_forever DESC, r.votes_up DESC,
         try_cast(r.weighted_vote_score AS DOUBLE) DESC, source_file DESC, place
