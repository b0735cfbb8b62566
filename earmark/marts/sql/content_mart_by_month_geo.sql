WITH sliced AS (
    SELECT *, CAST(date_trunc('month', session_date) AS DATE) AS month_start
    FROM $joined_rows
    WHERE session_date IS NOT NULL AND usage_geo_id IS NOT NULL
),
totals AS (
    SELECT month_start, usage_geo_id, main_content_id, count(DISTINCT puid) AS unique_users,
           sum("hours") AS total_hours, count(DISTINCT usage_platform_ru) AS platforms_count
    FROM sliced
    GROUP BY ALL
),
progress AS (
    SELECT month_start, usage_geo_id, main_content_id, 100 * avg(finished) AS avg_finished_percent
    FROM (
        SELECT month_start, usage_geo_id, main_content_id, puid,
               least(sum("hours") / max(main_content_duration_hours), 1) AS finished
        FROM sliced
        GROUP BY ALL
    )
    GROUP BY ALL
),
audiences AS (
    SELECT month_start, usage_geo_id, count(*) AS audience
    FROM (SELECT DISTINCT month_start, usage_geo_id, puid FROM sliced)
    GROUP BY ALL
)
SELECT month_start, usage_geo_id, main_content_id, unique_users, total_hours, avg_finished_percent, platforms_count,
       unique_users / audience AS popularity
FROM totals
JOIN progress USING (month_start, usage_geo_id, main_content_id)
JOIN audiences USING (month_start, usage_geo_id)
