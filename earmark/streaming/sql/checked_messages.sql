WITH sessions AS (SELECT * FROM session_feed)
SELECT * FROM $checked_sessions
