SELECT count(*) AS sessions_before,
       count(*) FILTER (is_valid) AS sessions_after,
       count(*) FILTER (NOT is_valid) AS sessions_dropped,
       count(*) FILTER (is_valid AND app_version IS NULL) AS versions_filled,
       (SELECT title_rows - positive_count FROM $duration_audit) AS durations_replaced,
       $lower_median_duration AS median_hours
FROM $checked_sessions
