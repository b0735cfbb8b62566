SELECT puid,
       sum("hours") AS total_hours,
       count(DISTINCT session_date) AS active_days,
       count(DISTINCT main_content_id) AS unique_content_count,
       max(session_date) AS last_date,
       count(DISTINCT main_content_id) FILTER (adult_content_flg) AS adult_content_count,
       count(DISTINCT main_content_id) FILTER (kids_content_flg) AS kids_content_count
FROM $joined_rows
GROUP BY puid
