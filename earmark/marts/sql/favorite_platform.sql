SELECT puid, usage_platform_ru AS favourite_platform
FROM $joined_rows
WHERE puid IS NOT NULL
GROUP BY puid, usage_platform_ru
QUALIFY row_number() OVER (PARTITION BY puid ORDER BY round(sum("hours"), 6) DESC, usage_platform_ru NULLS LAST) = 1
