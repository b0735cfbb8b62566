SELECT main_content_type, count(*) AS sessions, count(DISTINCT puid) AS users
FROM $joined_rows
GROUP BY main_content_type
ORDER BY sessions DESC, main_content_type NULLS LAST
LIMIT 20
