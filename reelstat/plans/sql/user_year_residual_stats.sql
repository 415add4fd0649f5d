-- uses: valid, split, resamples, pref
SELECT user_id, release_year, s, m, n FROM p_uyrs
