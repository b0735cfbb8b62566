SELECT DISTINCT puid, main_content_id FROM $joined_rows WHERE puid IS NOT NULL
