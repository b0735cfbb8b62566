WITH sessions AS $filter_sessions
SELECT * FROM $publish_marts
