WITH sessions AS $winning_messages
SELECT * FROM $daily_user_mart
