WITH steps AS (
    SELECT main_content_id AS from_content_id,
           lead(main_content_id) OVER (
               PARTITION BY puid ORDER BY min(session_date), min(audition_id) NULLS LAST, main_content_id
           ) AS to_content_id
    FROM $joined_rows
    WHERE puid IS NOT NULL AND session_date IS NOT NULL
    GROUP BY puid, main_content_id
)
SELECT from_content_id, to_content_id, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_content_id) AS "share"
FROM steps
WHERE to_content_id IS NOT NULL
GROUP BY from_content_id, to_content_id
