SELECT * EXCLUDE (__index_level_0__) FROM sessions ANTI JOIN session_feed USING (audition_id)
UNION ALL BY NAME
SELECT * EXCLUDE (delivery_id, sent_at) FROM $winning_messages
