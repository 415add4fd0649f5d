-- uses: valid, split, resamples, pref
SELECT user_id, genres, genre_b FROM p_ug
