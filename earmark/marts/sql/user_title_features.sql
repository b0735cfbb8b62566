WITH pairs AS (SELECT puid, main_content_id, finished_percent FROM $user_content_mart WHERE puid IS NOT NULL),
tastes AS (
    SELECT puid, main_content_id, sum(total_hours) AS genre_hours, min(genre_rank) AS best_genre_rank
    FROM pairs JOIN $title_genres USING (main_content_id) JOIN $user_genre_mart USING (puid, genre)
    GROUP BY ALL
)
SELECT puid, main_content_id, finished_percent,
       profile.total_hours AS user_hours, profile.completion_rate AS user_completion_rate,
       popularity AS title_popularity, avg_finished_percent AS title_finished_percent,
       coalesce(genre_hours, 0) AS genre_hours, best_genre_rank
FROM pairs
JOIN $user_mart AS profile USING (puid)
JOIN $content_mart USING (main_content_id)
LEFT JOIN tastes USING (puid, main_content_id)
