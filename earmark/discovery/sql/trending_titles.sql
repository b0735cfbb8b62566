WITH weekly AS (
    SELECT CAST(date_trunc('week', session_date) AS DATE) AS week_start, main_content_id, count(DISTINCT puid) AS users
    FROM $joined_rows
    WHERE puid IS NOT NULL AND session_date IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT weekly.*, coalesce(earlier.users, 0) AS previous_users, weekly.users - previous_users AS growth
    FROM weekly
    LEFT JOIN weekly AS earlier
        ON earlier.main_content_id = weekly.main_content_id AND earlier.week_start = weekly.week_start - 7
)
SELECT week_start,
       CAST(row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, main_content_id) AS INTEGER) AS trend_rank,
       main_content_id, users, previous_users, growth
FROM compared
WHERE growth > 0
QUALIFY trend_rank <= 20
