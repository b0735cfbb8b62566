-- By way of a decimal, a value such as 0.12345 is rounded as it is written, not as it is stored.
SELECT day_of_week,
       CAST(round(CAST(avg("hours") AS DECIMAL(18, 12)), 4) AS DOUBLE) AS avg_hours,
       CAST(round(CAST(quantile_disc("hours", 0.5) AS DECIMAL(18, 12)), 4) AS DOUBLE) AS median_hours,
       count(*) AS sessions
FROM $joined_rows
GROUP BY day_of_week
ORDER BY day_of_week NULLS FIRST
