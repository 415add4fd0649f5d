-- uses: valid, split
SELECT user_id, movie_id, rating, rated_at, cold_user, cold_movie FROM split WHERE is_drawn AND (cold_user OR cold_movie)
