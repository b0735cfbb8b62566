SELECT genre,
       CAST(row_number() OVER (PARTITION BY genre ORDER BY unique_users DESC, main_content_id) AS INTEGER)
           AS title_rank,
       main_content_id, unique_users, avg_finished_percent
FROM $content_mart JOIN $title_genres USING (main_content_id)
QUALIFY title_rank <= 10
