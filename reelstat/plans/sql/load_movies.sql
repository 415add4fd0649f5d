-- uses: movielines
SELECT line_no, movie_id, title, genres FROM parsed_movies
