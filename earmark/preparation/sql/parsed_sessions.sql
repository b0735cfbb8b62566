SELECT * EXCLUDE (session_date) REPLACE (session_date AS msk_business_dt_str) FROM $dated_sessions
