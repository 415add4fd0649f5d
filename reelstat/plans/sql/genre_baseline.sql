-- uses: valid, split, resamples, pref
SELECT genres, genre_reg FROM p_greg
