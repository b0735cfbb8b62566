SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start,
       count(*) AS received,
       count(DISTINCT delivery_id) AS messages,
       count(DISTINCT delivery_id) FILTER (NOT is_valid) AS invalid_hours,
       count(DISTINCT delivery_id) FILTER (puid IS NULL) AS null_users,
       count(DISTINCT delivery_id) FILTER (session_date IS NULL) AS bad_dates,
       count(DISTINCT delivery_id) FILTER (
           session_date < CAST(make_timestamp(epoch_us(sent_at)) + INTERVAL 3 HOUR AS DATE) - 1
       ) AS late_messages
FROM $checked_messages
GROUP BY hour_start
