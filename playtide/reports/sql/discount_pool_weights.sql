-- uses: clean_episodes
SELECT steam_app_id, count(*) AS clean_episodes, count(*) / sum(count(*)) OVER () AS pool_share
FROM clean_episodes GROUP BY 1
