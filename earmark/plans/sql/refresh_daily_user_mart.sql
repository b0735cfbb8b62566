WITH sessions AS $upsert_sessions
SELECT * FROM $daily_user_mart
