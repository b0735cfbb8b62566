WITH gaps AS (
    SELECT *, session_date - lag(session_date) OVER (PARTITION BY puid ORDER BY session_date) - 1 AS idle
    FROM $active_days
),
streaks AS (
    SELECT puid, min(session_date) AS first_day, count(*) AS length_days, max(idle) AS idle,
           count(*) FILTER (isodow(session_date) >= 6) AS weekend_days
    FROM (SELECT *, count(*) FILTER (idle > 0) OVER (PARTITION BY puid ORDER BY session_date) AS streak FROM gaps)
    GROUP BY puid, streak
)
SELECT puid, count(*) AS streak_count, CAST(max(length_days) AS INTEGER) AS longest_streak,
       first(first_day ORDER BY length_days DESC, first_day) AS longest_streak_start,
       CAST(coalesce(max(idle), 0) AS INTEGER) AS longest_break, sum(weekend_days) / sum(length_days) AS weekend_share
FROM streaks
GROUP BY puid
