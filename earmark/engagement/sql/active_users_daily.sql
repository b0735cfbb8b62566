WITH activity AS (SELECT *, min(session_date) OVER (PARTITION BY puid) AS first_date FROM $active_days),
calendar AS (SELECT DISTINCT session_date AS today FROM activity)
SELECT today AS session_date,
       count(DISTINCT puid) FILTER (activity.session_date = today) AS users_1d,
       count(DISTINCT puid) FILTER (activity.session_date > today - 7) AS users_7d,
       count(DISTINCT puid) AS users_28d,
       count(DISTINCT puid) FILTER (first_date = today) AS new_users,
       users_1d / users_28d AS stickiness
FROM calendar JOIN activity ON activity.session_date BETWEEN today - 27 AND today
GROUP BY today
