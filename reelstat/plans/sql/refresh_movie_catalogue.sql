-- uses: movielines
SELECT movie_id, title, genres FROM release
UNION ALL
SELECT movie_id, title, genres FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM release)
