SELECT * EXCLUDE (session_date, day_of_week) REPLACE (session_date AS msk_business_dt_str) FROM $valid_sessions
