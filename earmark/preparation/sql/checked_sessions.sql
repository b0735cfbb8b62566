SELECT *, coalesce("hours" BETWEEN 0 AND 24 AND hours_sessions_long BETWEEN 0 AND 24, false) AS is_valid
FROM $labelled_sessions
