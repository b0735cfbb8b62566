SELECT *
FROM session_feed
WHERE audition_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY audition_id ORDER BY sent_at DESC, delivery_id DESC) = 1
