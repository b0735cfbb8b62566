WITH lines AS (
    SELECT 'usage_platform_ru' AS report, row_number() OVER (ORDER BY users DESC, usage_platform_ru) AS line,
           usage_platform_ru AS label, users, sessions, CAST(NULL AS DOUBLE) AS avg_hours
    FROM $distribution_by_column
    UNION ALL
    SELECT 'genre', row_number() OVER (ORDER BY users DESC, genre), genre, users, sessions, NULL
    FROM $distribution_by_genre
    UNION ALL
    SELECT 'content_type', row_number() OVER (ORDER BY sessions DESC, main_content_type NULLS LAST),
           main_content_type, users, sessions, NULL
    FROM $content_type_report
    UNION ALL
    SELECT 'weekday', row_number() OVER (ORDER BY day_of_week NULLS FIRST), day_of_week, NULL, sessions, avg_hours
    FROM $weekday_report
    UNION ALL
    SELECT 'geo', row_number() OVER (ORDER BY sessions DESC, usage_geo_id), usage_geo_id, NULL, sessions, avg_hours
    FROM $geo_report
)
SELECT report, CAST(line AS INTEGER) AS line_number, label, users, sessions, avg_hours FROM lines WHERE line <= 20
