SELECT session_date,
       count(*) AS sessions,
       count(*) FILTER (NOT is_valid) AS invalid_hours,
       count(*) FILTER (puid IS NULL) AS null_users,
       count(*) FILTER (app_version IS NULL) AS null_versions,
       count(*) FILTER (is_listed IS NOT TRUE) AS orphan_rows,
       count(*) FILTER (id_rows > 1) AS repeated_id_rows
FROM (
    SELECT *, main_content_id IN (SELECT main_content_id FROM titles) AS is_listed,
           count(audition_id) OVER (PARTITION BY audition_id) AS id_rows
    FROM $checked_sessions
)
GROUP BY session_date
