SELECT source, steam_app_id, month_label, count(*) AS row_count
FROM monthly_players
WHERE steam_app_id IS NOT NULL
  AND CASE source
          WHEN 'kaggle'
              THEN try_strptime(regexp_extract(month_label, '^\w{3}-\d\d$'), '%b-%y') IS NULL
          WHEN 'steamcharts'
              THEN month_label != 'Last 30 Days'
                   AND try_strptime(regexp_extract(month_label, '^\w+ \d{4}$'), '%B %Y') IS NULL END
GROUP BY ALL
