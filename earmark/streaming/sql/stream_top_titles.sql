WITH windowed AS (
    SELECT to_timestamp((floor(epoch(sent_at) / 21600) - unnest([0, 1, 2, 3])) * 21600) AS window_start,
           main_content_id, puid
    FROM $checked_messages SEMI JOIN titles USING (main_content_id)
    WHERE is_valid AND puid IS NOT NULL
)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(DISTINCT puid) DESC, main_content_id)
           AS INTEGER) AS title_rank,
       main_content_id, count(DISTINCT puid) AS users
FROM windowed
GROUP BY window_start, main_content_id
QUALIFY title_rank <= 10
