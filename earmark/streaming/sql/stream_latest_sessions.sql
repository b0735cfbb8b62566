SELECT audition_id, * EXCLUDE (audition_id)
FROM $winning_messages
JOIN (SELECT audition_id, count(DISTINCT delivery_id) AS "versions" FROM session_feed GROUP BY ALL) USING (audition_id)
