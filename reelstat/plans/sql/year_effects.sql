-- uses: valid, split, model
SELECT release_year, relyr_b, n FROM year_fx
