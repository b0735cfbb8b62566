SELECT DISTINCT delivery_id,
       CASE
           WHEN NOT is_valid THEN 'invalid_hours'
           WHEN main_content_id IN (SELECT main_content_id FROM titles) THEN 'accepted'
           ELSE 'unknown_title'
       END AS outcome,
       audition_id, puid, main_content_id, session_date, coalesce(app_version, 'unknown') AS app_version
FROM $checked_messages
