SELECT 'sessions_read' AS metric, count(*) AS "value" FROM sessions
UNION ALL SELECT 'titles_read', count(*) FROM titles
UNION ALL SELECT 'repeated_session_ids', count(*) FROM $duplicate_keys WHERE table_name = 'sessions'
UNION ALL SELECT 'repeated_title_ids', count(*) FROM $duplicate_keys WHERE table_name = 'titles'
UNION ALL SELECT 'sessions_dropped', sessions_dropped FROM $cleaning_audit
UNION ALL SELECT 'sessions_valid', sessions_after FROM $cleaning_audit
UNION ALL SELECT 'durations_replaced', durations_replaced FROM $cleaning_audit
UNION ALL SELECT 'joined_rows', rows_after FROM $join_audit
UNION ALL SELECT mart, row_count FROM $publish_marts WHERE (SELECT rows_after <= rows_before FROM $join_audit)
