-- uses: valid, movielines
SELECT v.movie_id, count(*) AS n_ratings, count(DISTINCT v.user_id) AS n_users,
       v.movie_id IN (SELECT movie_id FROM parsed_movies WHERE movie_id IS NOT NULL) AS in_new_release
FROM valid v WHERE v.movie_id NOT IN (SELECT movie_id FROM movies)
GROUP BY v.movie_id
