SELECT puid, main_content_type AS favorite_content_type
FROM $joined_rows
WHERE puid IS NOT NULL
GROUP BY puid, main_content_type
QUALIFY row_number() OVER (PARTITION BY puid ORDER BY round(sum("hours"), 6) DESC, main_content_type NULLS LAST) = 1
