SELECT DISTINCT main_content_id, genre FROM $parse_genres WHERE main_content_id IS NOT NULL AND genre <> ''
