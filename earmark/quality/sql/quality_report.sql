SELECT * FROM (
    SELECT table_name, 'null_values' AS check_name, column_name, null_count AS violations FROM $null_profile
    UNION ALL
    SELECT 'sessions', 'invalid_hours', 'hours', count(*) FROM $checked_sessions WHERE NOT is_valid
    UNION ALL
    SELECT 'titles', unnest(['nan_duration', 'zero_duration', 'negative_duration']), 'main_content_duration_hours',
           unnest([nan_count, zero_count, negative_count])
    FROM $duration_audit
    UNION ALL
    SELECT table_name, 'duplicate_keys', if(table_name = 'sessions', 'audition_id', 'main_content_id'), count(*)
    FROM $duplicate_keys
    GROUP BY table_name
)
WHERE violations > 0
