WITH tastes AS (SELECT puid, genre, count(*) OVER (PARTITION BY genre) AS users FROM $user_genre_mart)
SELECT a.genre AS genre_a, b.genre AS genre_b, a.users AS users_a, b.users AS users_b, count(*) AS shared_users,
       count(*) * (SELECT count(DISTINCT puid) FROM tastes) / (a.users * b.users) AS lift
FROM tastes a JOIN tastes b ON a.puid = b.puid AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.users, b.users
HAVING count(*) >= 5
