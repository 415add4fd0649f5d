side_e AS (SELECT s.*, a.genres, a.release_year FROM side s LEFT JOIN attrs a ON s.movie_id = a.movie_id),
test_e AS (SELECT d.resample, d.user_id, d.movie_id, d.rating, a.genres, a.release_year FROM drawn_rs d LEFT JOIN attrs a ON d.movie_id = a.movie_id),
r_movie AS (
    SELECT resample, movie_id, sum(rating - mu) / (count(*) + 0.5) AS movie_b FROM side_e, mu_tr GROUP BY resample, movie_id
),
r_test AS (SELECT t.*, m.movie_b, mu_tr.mu FROM test_e t JOIN r_movie m ON t.resample = m.resample AND t.movie_id = m.movie_id, mu_tr),
r_genre AS (SELECT resample, genres, sum(rating - mu - movie_b) / (count(*) + 0.5) AS genre_b FROM r_test GROUP BY resample, genres),
r_user AS (SELECT resample, user_id, sum(rating - mu - movie_b) / (count(*) + 6.5) AS user_b FROM r_test GROUP BY resample, user_id),
r_year AS (SELECT resample, release_year, sum(rating - mu - movie_b) / (count(*) + 6.5) AS relyr_b FROM r_test GROUP BY resample, release_year),
r_pred AS (
    SELECT t.resample, t.rating, least(greatest(t.mu + t.movie_b + g.genre_b + u.user_b + y.relyr_b, 0.5), 5.0) AS prediction
    FROM r_test t
    JOIN r_genre g ON t.resample = g.resample AND t.genres IS NOT DISTINCT FROM g.genres
    JOIN r_user u ON t.resample = u.resample AND t.user_id = u.user_id
    JOIN r_year y ON t.resample = y.resample AND t.release_year IS NOT DISTINCT FROM y.release_year
)
