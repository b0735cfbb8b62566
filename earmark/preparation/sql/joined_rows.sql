SELECT * FROM $valid_sessions JOIN $titles_with_genres USING (main_content_id)
