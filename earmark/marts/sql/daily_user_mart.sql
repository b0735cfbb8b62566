SELECT puid, session_date, day_of_week,
       count(DISTINCT main_content_id) AS content_count, sum("hours") AS hours_spent, count(*) AS sessions_count
FROM $joined_rows
GROUP BY puid, session_date, day_of_week
