WITH scored AS (
    SELECT puid, similar_content_id AS main_content_id, sum(similarity) AS score, count(*) AS source_titles
    FROM $played_titles JOIN $similar_titles USING (main_content_id)
    GROUP BY puid, similar_content_id
)
SELECT puid,
       CAST(row_number() OVER (PARTITION BY puid ORDER BY round(score, 9) DESC, main_content_id) AS INTEGER)
           AS title_rank,
       main_content_id, score, source_titles
FROM scored ANTI JOIN $played_titles USING (puid, main_content_id)
QUALIFY title_rank <= 10
