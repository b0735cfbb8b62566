SELECT 'sessions' AS table_name, CAST(audition_id AS VARCHAR) AS key_value,
       CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM sessions GROUP BY ALL)
GROUP BY audition_id
HAVING sum(copies) > 1
UNION ALL
SELECT 'titles', main_content_id, CAST(sum(copies) AS BIGINT), count(*)
FROM (SELECT *, count(*) AS copies FROM titles GROUP BY ALL)
GROUP BY main_content_id
HAVING sum(copies) > 1
