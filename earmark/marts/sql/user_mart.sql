SELECT puid, total_hours, active_days, unique_content_count, unique_genres_count, completion_rate,
       favorite_genre, favorite_content_type, favourite_platform, last_date, adult_content_count, kids_content_count
FROM $user_activity
LEFT JOIN $user_genre_diversity USING (puid)
LEFT JOIN (SELECT puid, avg(finished_percent) AS completion_rate FROM $user_content_mart GROUP BY puid) USING (puid)
LEFT JOIN $favorite_genre USING (puid)
LEFT JOIN $favorite_content_type USING (puid)
LEFT JOIN $favorite_platform USING (puid)
