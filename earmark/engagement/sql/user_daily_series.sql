WITH mart AS (
    SELECT *, session_date AS active_on
    FROM $daily_user_mart
    WHERE puid IS NOT NULL AND session_date BETWEEN DATE '2025-01-06' AND DATE '2025-04-27'
),
grid AS (
    SELECT puid,
           CAST(unnest(generate_series(min(session_date), DATE '2025-04-27', INTERVAL 1 DAY)) AS DATE) AS session_date
    FROM mart
    GROUP BY puid
)
SELECT puid, session_date, coalesce(hours_spent, 0) AS hours_spent, coalesce(sessions_count, 0) AS sessions_count,
       coalesce(sum(mart.hours_spent) OVER (so_far ROWS 6 PRECEDING), 0) AS hours_7d,
       CAST(session_date - max(active_on) OVER so_far AS INTEGER) AS days_since_active
FROM grid LEFT JOIN mart USING (puid, session_date)
WINDOW so_far AS (PARTITION BY puid ORDER BY session_date)
