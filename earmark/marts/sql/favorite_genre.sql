SELECT puid, genre AS favorite_genre FROM $user_genre_mart WHERE genre_rank = 1
