WITH counted AS (
    SELECT column_name, "value", count(DISTINCT puid) AS users, count(*) AS sessions
    FROM (
        SELECT puid,
               unnest(['app_version', 'usage_geo_id', 'kids_content_flg', 'main_author_id']) AS column_name,
               unnest([app_version, usage_geo_id, CAST(kids_content_flg AS VARCHAR), main_author_id]) AS "value"
        FROM $joined_rows
    )
    WHERE "value" IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT 'genre', * FROM $distribution_by_genre
)
SELECT column_name,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY users DESC, "value") AS INTEGER) AS value_rank,
       "value", users, sessions
FROM counted
QUALIFY value_rank <= 20
