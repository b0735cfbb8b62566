SELECT 'user_content_mart' AS mart, count(*) AS row_count, coalesce(sum(total_hours), 0) AS total_hours
FROM $user_content_mart
UNION ALL SELECT 'user_genre_mart', count(*), coalesce(sum(total_hours), 0) FROM $user_genre_mart
UNION ALL SELECT 'user_mart', count(*), coalesce(sum(total_hours), 0) FROM $user_activity
UNION ALL SELECT 'content_mart', count(*), coalesce(sum(total_hours), 0) FROM $content_mart
UNION ALL SELECT 'daily_user_mart', count(*), coalesce(sum(hours_spent), 0) FROM $daily_user_mart
