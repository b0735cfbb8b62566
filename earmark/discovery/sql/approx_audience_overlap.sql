SELECT title_a AS content_id_a, title_b AS content_id_b, shared_users,
       shared_users / (users_a + users_b - shared_users) AS jaccard
FROM $title_pairs
WHERE title_a < title_b AND users_a >= 5 AND users_b >= 5
  AND 10 * shared_users >= 3 * (users_a + users_b - shared_users)
