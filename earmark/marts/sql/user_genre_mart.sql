SELECT puid, genre,
       sum("hours") AS total_hours,
       count(*) AS sessions_count,
       count(DISTINCT main_content_id) FILTER (is_completed = 1) AS completed_count,
       CAST(row_number() OVER (PARTITION BY puid ORDER BY round(sum("hours"), 6) DESC, genre) AS INTEGER) AS genre_rank,
       count(DISTINCT main_content_id) FILTER (adult_content_flg) AS adult_count,
       count(DISTINCT main_content_id) FILTER (kids_content_flg) AS kids_count
FROM $genre_rows JOIN $user_content_mart USING (puid, main_content_id)
GROUP BY puid, genre
