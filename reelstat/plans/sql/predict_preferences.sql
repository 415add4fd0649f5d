-- uses: valid, split, resamples, pref
SELECT resample, user_id, movie_id, rating, prediction FROM p_pred
