-- uses: clean_episodes
SELECT sale_outcome, count(sale_start) AS episodes,
       count(sale_start) / (SELECT nullif(count(*), 0) FROM clean_episodes) AS share
FROM unnest(['no_lift', 'returned_to_baseline', 'elevated_after', 'below_baseline_after'])
    t(sale_outcome)
LEFT JOIN clean_episodes USING (sale_outcome)
GROUP BY 1
