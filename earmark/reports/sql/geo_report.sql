SELECT usage_geo_id, CAST(round(CAST(avg("hours") AS DECIMAL(18, 12)), 4) AS DOUBLE) AS avg_hours, count(*) AS sessions
FROM $joined_rows
WHERE usage_geo_id IS NOT NULL
GROUP BY usage_geo_id
ORDER BY sessions DESC, usage_geo_id
LIMIT 15
