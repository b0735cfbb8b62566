SELECT puid,
       CAST(row_number() OVER (PARTITION BY puid ORDER BY last_listening_date DESC NULLS LAST, main_content_id)
           AS INTEGER) AS shelf_rank,
       main_content_id, finished_percent, last_listening_date
FROM $user_content_mart
WHERE puid IS NOT NULL AND total_hours > 0 AND is_completed = 0
QUALIFY shelf_rank <= 5
