SELECT CAST(grouping(usage_geo_id, usage_platform_ru, main_content_type) AS INTEGER) AS total_level,
       usage_geo_id, usage_platform_ru, main_content_type,
       count(DISTINCT puid) AS users, count(*) AS sessions, sum("hours") AS total_hours
FROM $joined_rows
GROUP BY CUBE (usage_geo_id, usage_platform_ru, main_content_type)
HAVING count(*) > 0
