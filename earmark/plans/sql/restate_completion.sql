SELECT coalesce(earlier.puid, later.puid) AS puid,
       coalesce(earlier.main_content_id, later.main_content_id) AS main_content_id,
       CASE
           WHEN earlier.is_completed IS NULL THEN 'added'
           WHEN later.is_completed IS NULL THEN 'removed'
           WHEN later.is_completed = 1 THEN 'completed'
           ELSE 'reopened'
       END AS change,
       earlier.finished_percent AS old_finished_percent,
       later.finished_percent AS new_finished_percent
FROM $user_content_mart AS earlier
FULL JOIN (WITH titles AS $upsert_titles SELECT * FROM $user_content_mart) AS later
    ON earlier.puid IS NOT DISTINCT FROM later.puid AND earlier.main_content_id = later.main_content_id
WHERE earlier.is_completed IS DISTINCT FROM later.is_completed
