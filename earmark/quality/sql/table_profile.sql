WITH described AS (
    SELECT 'sessions' AS table_name, column_name, column_type, row_number() OVER () AS place,
           (SELECT count(*) FROM sessions) AS row_count
    FROM (DESCRIBE SELECT * FROM sessions)
    UNION ALL
    SELECT 'titles', column_name, column_type, row_number() OVER (), (SELECT count(*) FROM titles)
    FROM (DESCRIBE SELECT * FROM titles)
    UNION ALL
    SELECT 'sessions_filtered', column_name, column_type, row_number() OVER (), (SELECT count(*) FROM $filter_sessions)
    FROM (DESCRIBE SELECT * FROM $filter_sessions)
)
SELECT table_name, column_name, CAST(place AS INTEGER) AS column_position,
       replace(lower(column_type), 'varchar', 'string') AS data_type,
       CAST(count(*) OVER (PARTITION BY table_name) AS INTEGER) AS column_count, row_count
FROM described
