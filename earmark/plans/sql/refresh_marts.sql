WITH sessions AS $upsert_sessions, titles AS $upsert_titles
SELECT * FROM $user_mart
