-- uses: complete_fine_days
SELECT steam_app_id, activity_date, avg_players,
       (SELECT ifnull(list(ln(b.avg_players) ORDER BY b.activity_date), []) FROM complete_fine_days b
        WHERE b.steam_app_id = d.steam_app_id AND b.avg_players > 0
          AND d.activity_date - b.activity_date BETWEEN 1 AND 28) AS baseline
FROM complete_fine_days d WHERE avg_players > 0
