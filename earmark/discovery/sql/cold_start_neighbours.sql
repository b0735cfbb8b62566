WITH tags AS (
    SELECT *, count(*) OVER (PARTITION BY main_content_id) AS tag_count
    FROM (
        SELECT main_content_id, 'genre' AS kind, genre AS tag FROM $parse_genres
        UNION
        SELECT main_content_id, 'author', main_author_id FROM titles
    )
    LEFT JOIN (SELECT main_content_id, unique_users FROM $content_mart) USING (main_content_id)
    WHERE main_content_id IS NOT NULL AND tag <> ''
), pairs AS (
    SELECT cold.main_content_id, played.main_content_id AS similar_content_id, played.unique_users,
           count(*) AS shared_tags, count(*) / (cold.tag_count + played.tag_count - count(*)) AS similarity
    FROM tags AS cold JOIN tags AS played USING (kind, tag)
    WHERE cold.unique_users IS NULL AND played.unique_users IS NOT NULL
    GROUP BY cold.main_content_id, cold.tag_count, played.main_content_id, played.tag_count, played.unique_users
)
SELECT main_content_id,
       CAST(row_number() OVER (
           PARTITION BY main_content_id ORDER BY round(similarity, 9) DESC, unique_users DESC, similar_content_id
       ) AS INTEGER) AS neighbour_rank,
       similar_content_id, shared_tags, similarity
FROM pairs
QUALIFY neighbour_rank <= 10
