SELECT usage_platform_ru, count(DISTINCT puid) AS users, count(*) AS sessions
FROM $joined_rows
WHERE usage_platform_ru IS NOT NULL
GROUP BY usage_platform_ru
ORDER BY users DESC, usage_platform_ru
