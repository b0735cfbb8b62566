WITH counted AS (
    SELECT 'sessions' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) FROM $parsed_sessions)
    UNPIVOT (null_count FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
    UNION ALL
    SELECT 'titles', *
    FROM (SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) FROM titles)
    UNPIVOT (null_count FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
)
SELECT table_name, column_name, null_count, ((20000 * null_count + row_count) // (2 * row_count)) / 100 AS null_percent
FROM counted
WHERE null_count > 0
