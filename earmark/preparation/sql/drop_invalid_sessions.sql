SELECT * EXCLUDE (session_date, day_of_week, is_valid) FROM $checked_sessions WHERE is_valid
