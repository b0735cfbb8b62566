SELECT puid,
       CAST(row_number() OVER (PARTITION BY puid ORDER BY unique_users DESC, main_content_id) AS INTEGER) AS title_rank,
       main_content_id, genre, unique_users
FROM $content_mart
JOIN $title_genres USING (main_content_id)
JOIN $favorite_genre ON genre = favorite_genre
ANTI JOIN $played_titles USING (puid, main_content_id)
QUALIFY title_rank <= 10
