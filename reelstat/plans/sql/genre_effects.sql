-- uses: valid, split, model
SELECT genres, genre_b, n FROM genre_fx
