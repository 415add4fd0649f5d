-- uses: valid, split, resamples
SELECT resample, user_id, movie_id, rating, rated_at FROM drawn_rs
