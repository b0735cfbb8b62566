SELECT * FROM $valid_sessions ANTI JOIN titles USING (main_content_id)
