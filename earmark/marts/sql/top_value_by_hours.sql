SELECT puid, dimension, top_value, sum("hours") AS top_hours
FROM (
    SELECT puid, "hours",
           unnest(['usage_geo_id', 'main_author_id', 'app_version']) AS dimension,
           unnest([usage_geo_id, main_author_id, app_version]) AS top_value
    FROM $joined_rows
)
GROUP BY puid, dimension, top_value
QUALIFY row_number() OVER (PARTITION BY puid, dimension ORDER BY round(top_hours, 6) DESC, top_value NULLS LAST) = 1
