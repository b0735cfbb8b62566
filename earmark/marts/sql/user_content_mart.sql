SELECT puid, main_content_id,
       sum("hours") AS total_hours,
       count(*) AS sessions_count,
       least(total_hours / max(main_content_duration_hours), 1) AS finished_percent,
       CAST(finished_percent >= 1 AS INTEGER) AS is_completed,
       max(session_date) AS last_listening_date,
       CAST(max(session_date) - min(session_date) + 1 AS INTEGER) AS days_spent,
       total_hours / sessions_count AS avg_session_hours
FROM $joined_rows
GROUP BY puid, main_content_id
