WITH RECURSIVE links AS (
    SELECT title_a, title_b
    FROM $title_pairs
    WHERE shared_users >= 3 AND 16 * shared_users * shared_users >= users_a * users_b
),
reachable AS (
    SELECT main_content_id, main_content_id AS origin FROM $played_titles
    UNION
    SELECT title_b, origin FROM reachable JOIN links ON title_a = main_content_id AND origin < title_b
)
SELECT main_content_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reachable
GROUP BY main_content_id
