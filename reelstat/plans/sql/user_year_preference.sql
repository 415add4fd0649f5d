-- uses: valid, split, resamples, pref
SELECT user_id, release_year, relyr_b FROM p_uy
