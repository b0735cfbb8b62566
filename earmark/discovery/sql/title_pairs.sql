-- Every ordered pair of different titles with a shared user.
WITH played AS (SELECT *, count(*) OVER (PARTITION BY main_content_id) AS users FROM $played_titles)
SELECT a.main_content_id AS title_a, b.main_content_id AS title_b, a.users AS users_a, b.users AS users_b,
       count(*) AS shared_users
FROM played a JOIN played b ON a.puid = b.puid AND a.main_content_id <> b.main_content_id
GROUP BY ALL
