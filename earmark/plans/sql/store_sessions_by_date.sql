SELECT session_date, count(*) AS sessions, count(DISTINCT puid) AS users, sum("hours") AS total_hours
FROM $valid_sessions
GROUP BY session_date
