-- uses: valid, split, resamples, pref
SELECT 'movie' AS kind, CAST(movie_id AS VARCHAR) AS group_key, s, m, n FROM p_movie
UNION ALL SELECT 'genre', genres, s, m, n FROM p_genre
