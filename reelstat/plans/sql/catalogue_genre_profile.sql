-- uses: valid
SELECT m.genres, count(*) AS n_movies, coalesce(sum(c.n), 0) AS n_ratings, count(*) FILTER (WHERE c.n IS NULL) AS n_unrated
FROM movies m LEFT JOIN (SELECT movie_id, count(*) AS n FROM valid GROUP BY movie_id) c ON m.movie_id = c.movie_id
GROUP BY m.genres
