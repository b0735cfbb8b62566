SELECT puid, genre, total_hours, genre_rank FROM $user_genre_mart
