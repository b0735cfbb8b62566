SELECT puid, count(DISTINCT genre) AS unique_genres_count FROM $genre_rows WHERE puid IS NOT NULL GROUP BY puid
