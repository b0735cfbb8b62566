SELECT * REPLACE (coalesce(app_version, 'unknown') AS app_version) FROM sessions
