SELECT *, concat(recency_score, frequency_score, hours_score) AS segment
FROM (
    SELECT puid,
           CAST(1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
           CAST(1 + 5 * (rank() OVER (ORDER BY active_days) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
           CAST(1 + 5 * (rank() OVER (ORDER BY round(total_hours, 6)) - 1) // count(*) OVER () AS INTEGER)
               AS hours_score
    FROM $user_activity
    WHERE puid IS NOT NULL AND last_date IS NOT NULL
)
