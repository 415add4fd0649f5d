-- uses: valid, split
SELECT user_id, movie_id, rating, rated_at, split FROM split
