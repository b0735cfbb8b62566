SELECT main_content_id, unique_users, total_hours, avg_finished_percent, platforms_count,
       unique_users / $audience_size AS popularity
FROM (
    SELECT main_content_id, count(DISTINCT puid) AS unique_users, sum("hours") AS total_hours,
           count(DISTINCT usage_platform_ru) AS platforms_count
    FROM $joined_rows
    GROUP BY main_content_id
)
JOIN (
    SELECT main_content_id, 100 * avg(finished_percent) AS avg_finished_percent
    FROM $user_content_mart
    GROUP BY main_content_id
) USING (main_content_id)
