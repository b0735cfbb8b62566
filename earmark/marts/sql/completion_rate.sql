SELECT 'user' AS subject, puid AS subject_id, count(*) AS pairs, avg(finished_percent) AS completion_rate
FROM $user_content_mart
GROUP BY puid
UNION ALL
SELECT 'title', main_content_id, count(*), avg(finished_percent) FROM $user_content_mart GROUP BY main_content_id
