-- uses: dim_game
SELECT (row_number() OVER (ORDER BY count(*) DESC, genre))::INT AS position, genre, count(*) AS games
FROM (SELECT unnest(regexp_split_to_array(trim(steam_genres, ' '), ' *, *')) AS genre FROM dim_game)
GROUP BY genre
QUALIFY position <= 10
