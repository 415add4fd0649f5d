-- uses: valid, split, model
SELECT movie_id, movie_b, n FROM movie_fx
