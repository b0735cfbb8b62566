SELECT DISTINCT puid, session_date FROM $joined_rows WHERE puid IS NOT NULL AND session_date IS NOT NULL
