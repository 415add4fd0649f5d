-- uses: valid
SELECT v.user_id, v.movie_id, v.rating, v.rated_at, s.movie_mean, s.movie_n, v.rating - s.movie_mean AS deviation
FROM valid v JOIN (SELECT movie_id, avg(rating) AS movie_mean, count(*) AS movie_n FROM valid GROUP BY movie_id) s
  ON v.movie_id = s.movie_id
