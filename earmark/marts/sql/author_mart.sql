WITH authored AS (SELECT * FROM $joined_rows WHERE main_author_id IS NOT NULL),
totals AS (
    SELECT main_author_id, count(DISTINCT main_content_id) AS content_count, count(DISTINCT puid) AS unique_users,
           sum("hours") AS total_hours
    FROM authored
    GROUP BY main_author_id
),
loyal AS (
    SELECT main_author_id, count(puid) FILTER (played >= 2) AS returning_users
    FROM (SELECT main_author_id, puid, count(DISTINCT main_content_id) AS played FROM authored GROUP BY ALL)
    GROUP BY main_author_id
),
leading_titles AS (
    SELECT main_author_id, main_content_id AS top_content_id
    FROM authored
    GROUP BY main_author_id, main_content_id
    QUALIFY row_number() OVER (PARTITION BY main_author_id ORDER BY round(sum("hours"), 6) DESC, main_content_id) = 1
)
SELECT * FROM totals JOIN loyal USING (main_author_id) JOIN leading_titles USING (main_author_id)
