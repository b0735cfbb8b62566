SELECT genre, count(DISTINCT puid) AS users, count(*) AS sessions
FROM $genre_rows
GROUP BY genre
ORDER BY users DESC, genre
