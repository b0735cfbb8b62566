SELECT main_content_id, count(*) AS sessions, count(DISTINCT puid) AS users, sum("hours") AS total_hours,
       min(session_date) AS first_date, max(session_date) AS last_date
FROM $orphan_sessions
GROUP BY main_content_id
