-- uses: monthly_figures
WITH calendar AS (
    SELECT m::DATE AS activity_month, lower(strftime(m, '%b-%y')) AS label
    FROM range(DATE '1969-01-01', DATE '2069-01-01', INTERVAL 1 MONTH) t(m)
)
SELECT * FROM monthly_figures LEFT JOIN calendar ON label = lower(month_label)
WHERE source = 'kaggle'
