WITH active_weeks AS (SELECT DISTINCT puid, CAST(date_trunc('week', session_date) AS DATE) AS monday FROM $active_days),
members AS (
    SELECT puid, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM active_weeks
    GROUP BY puid
)
SELECT cohort_week, CAST((monday - cohort_week) // 7 AS INTEGER) AS week_number,
       count(*) AS active_users, cohort_size, count(*) / cohort_size AS retention
FROM active_weeks JOIN members USING (puid)
GROUP BY cohort_week, monday, cohort_size
