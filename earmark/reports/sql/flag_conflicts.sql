SELECT main_content_id,
       count(*) AS sessions,
       count(*) FILTER (adult_content_flg) AS adult_sessions,
       count(*) FILTER (kids_content_flg) AS kids_sessions,
       count(*) FILTER (adult_content_flg AND kids_content_flg) AS both_sessions,
       count(DISTINCT puid) FILTER (user_has_both) AS users_with_both
FROM (
    SELECT *, bool_or(adult_content_flg) OVER pair AND bool_or(kids_content_flg) OVER pair AS user_has_both
    FROM $joined_rows
    WINDOW pair AS (PARTITION BY main_content_id, puid)
)
GROUP BY main_content_id
HAVING adult_sessions > 0 AND kids_sessions > 0
