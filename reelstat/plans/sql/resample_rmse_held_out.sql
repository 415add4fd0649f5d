-- uses: valid, split, resamples
, side_e AS (SELECT s.*, a.genres, a.release_year FROM side s LEFT JOIN attrs a ON s.movie_id = a.movie_id),
test_e AS (SELECT d.resample, d.user_id, d.movie_id, d.rating, a.genres, a.release_year FROM drawn_rs d LEFT JOIN attrs a ON d.movie_id = a.movie_id),
h_mu AS (SELECT resample, avg(rating) AS mu FROM side_e GROUP BY resample),
h_movie AS (SELECT s.resample, movie_id, sum(rating - mu) / (count(*) + 0.3) AS movie_b FROM side_e s JOIN h_mu USING (resample) GROUP BY s.resample, movie_id),
h_side AS (SELECT s.*, m.movie_b, h_mu.mu FROM side_e s JOIN h_movie m USING (resample, movie_id) JOIN h_mu USING (resample)),
h_genre AS (SELECT resample, genres, sum(rating - mu - movie_b) / (count(*) + 0.3) AS genre_b FROM h_side GROUP BY resample, genres),
h_user AS (SELECT resample, user_id, sum(rating - mu - movie_b) / (count(*) + 0.3) AS user_b FROM h_side GROUP BY resample, user_id),
h_year AS (SELECT resample, release_year, sum(rating - mu - movie_b) / (count(*) + 0.3) AS relyr_b FROM h_side GROUP BY resample, release_year),
h_pred AS (
    SELECT t.resample, t.rating, least(greatest(mu.mu + m.movie_b + g.genre_b + u.user_b + y.relyr_b, 0.5), 5.0) AS prediction
    FROM test_e t
    JOIN h_mu mu ON t.resample = mu.resample
    JOIN h_movie m ON t.resample = m.resample AND t.movie_id = m.movie_id
    JOIN h_genre g ON t.resample = g.resample AND t.genres IS NOT DISTINCT FROM g.genres
    JOIN h_user u ON t.resample = u.resample AND t.user_id = u.user_id
    JOIN h_year y ON t.resample = y.resample AND t.release_year IS NOT DISTINCT FROM y.release_year
)
SELECT resample, sqrt(avg((rating - prediction) ^ 2)) AS rmse, count(*) AS n_scored FROM h_pred GROUP BY resample
