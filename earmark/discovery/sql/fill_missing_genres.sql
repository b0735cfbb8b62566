-- Each step holds every title that has genres by then, with the title that they first came from.
WITH RECURSIVE links AS (SELECT * FROM $similar_titles WHERE neighbour_rank <= 3),
known AS (
    SELECT DISTINCT 0 AS step, main_content_id, main_content_id AS origin,
           CAST(NULL AS VARCHAR) AS source_content_id, 0 AS fill_round
    FROM $title_genres
    UNION ALL
    SELECT *
    FROM (
        SELECT step + 1 AS step, main_content_id, origin, source_content_id, fill_round FROM known
        UNION ALL
        SELECT step + 1, links.main_content_id, arg_min(origin, neighbour_rank),
               arg_min(similar_content_id, neighbour_rank), step + 1
        FROM links JOIN known ON known.main_content_id = similar_content_id
        WHERE links.main_content_id NOT IN (SELECT main_content_id FROM known)
        GROUP BY step, links.main_content_id
    )
    QUALIFY max(fill_round) OVER () = step
)
SELECT known.main_content_id, genre, source_content_id, fill_round
FROM known JOIN $title_genres AS own ON own.main_content_id = origin
WHERE fill_round = step AND step > 0
