SELECT * EXCLUDE (is_valid) REPLACE (coalesce(app_version, 'unknown') AS app_version)
FROM $checked_sessions
WHERE is_valid
