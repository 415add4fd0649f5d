-- uses: valid
SELECT movie_id, release_year FROM attrs
