SELECT max(duration) AS median_hours
FROM (
    SELECT main_content_duration_hours AS duration
    FROM titles
    WHERE duration > 0 AND NOT isnan(duration)
    QUALIFY row_number() OVER (ORDER BY duration) = (count(*) OVER () + 1) // 2
)
