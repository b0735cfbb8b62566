SELECT audition_id, puid, main_content_id, "hours", genre FROM $genre_rows
