SELECT main_content_id,
       count(*) AS started,
       count(*) FILTER (finished_percent >= 0.25) AS reached_25,
       count(*) FILTER (finished_percent >= 0.5) AS reached_50,
       count(*) FILTER (finished_percent >= 0.75) AS reached_75,
       count(*) FILTER (is_completed = 1) AS completed,
       quantile_disc(days_spent, 0.5) FILTER (is_completed = 1) AS median_days_spent
FROM $user_content_mart
WHERE puid IS NOT NULL
GROUP BY main_content_id
