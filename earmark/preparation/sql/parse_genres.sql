SELECT main_content_id, CAST(generate_subscripts(genres, 1) AS INTEGER) AS genre_position, unnest(genres) AS genre
FROM $titles_with_genres
UNION ALL
SELECT main_content_id, NULL, NULL FROM titles WHERE published_topic_title_list IS NULL
