-- uses: game_lifecycle, activity_health
WITH labels AS (
    SELECT 'lifecycle' AS report, lifecycle_pattern AS class_name FROM game_lifecycle
    UNION ALL
    SELECT 'health', IF(trend_rank_in_tier IS NULL, 'not_judged', health_class) FROM activity_health
), classes AS (
    SELECT report, unnest(names) AS class_name, unnest([1, 2, 3, 4, 5]) AS class_order
    FROM (VALUES ('lifecycle', ['growing', 'sustained', 'gradual_decline', 'front_loaded',
                                'insufficient_history']),
                 ('health', ['growing', 'stable', 'volatile', 'declining', 'not_judged']))
        t(report, names)
)
SELECT classes.*, count(labels.report) AS games
FROM classes LEFT JOIN labels USING (report, class_name) GROUP BY ALL
