SELECT title_a AS main_content_id,
       CAST(row_number() OVER (PARTITION BY title_a ORDER BY round(similarity, 9) DESC, title_b) AS INTEGER)
           AS neighbour_rank,
       title_b AS similar_content_id, shared_users, similarity
FROM (SELECT *, shared_users / sqrt(users_a * users_b) AS similarity FROM $title_pairs WHERE shared_users >= 2)
QUALIFY neighbour_rank <= 10
