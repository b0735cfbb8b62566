SELECT session_date, day_of_week, count(*) AS sessions FROM $labelled_sessions GROUP BY ALL
