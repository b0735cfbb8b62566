SELECT * REPLACE (
    CASE
        WHEN main_content_duration_hours > 0 AND NOT isnan(main_content_duration_hours)
        THEN main_content_duration_hours
        ELSE $lower_median_duration
    END AS main_content_duration_hours
)
FROM titles
