n_movies AS (
    SELECT movie_id, title, genres FROM release
    UNION ALL SELECT movie_id, title, genres FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM release)
),
n_keys AS (SELECT movie_id, genres, nullif(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS release_year FROM n_movies),
n_added AS (
    SELECT DISTINCT user_id, movie_id, rating, rated_at FROM loaded
    EXCEPT SELECT user_id, movie_id, rating, rated_at FROM ratings
),
n_all AS (SELECT user_id, movie_id, rating FROM train UNION ALL SELECT user_id, movie_id, rating FROM n_added),
n_rows AS (SELECT n.*, k.genres, k.release_year FROM n_all n LEFT JOIN n_keys k ON n.movie_id = k.movie_id),
r_mu AS (SELECT avg(rating) AS mu, count(*) AS n_train FROM n_rows),
r_mov AS (SELECT movie_id, sum(rating - mu) / (count(*) + 0.3) AS b FROM n_rows, r_mu GROUP BY movie_id),
r_res AS (SELECT n.*, rating - mu - b AS res FROM n_rows n JOIN r_mov USING (movie_id), r_mu),
r_gen AS (SELECT genres, sum(res) / (count(*) + 0.3) AS b FROM r_res GROUP BY genres),
r_usr AS (SELECT user_id, sum(res) / (count(*) + 0.3) AS b FROM r_res GROUP BY user_id),
r_yr AS (SELECT release_year, sum(res) / (count(*) + 0.3) AS b FROM r_res GROUP BY release_year),
r_error AS (
    SELECT sqrt(avg((h.rating - least(greatest(r_mu.mu + m.b + g.b + u.b + y.b, 0.5), 5.0)) ^ 2)) AS rmse, count(*) AS n
    FROM heldout h LEFT JOIN n_keys k ON h.movie_id = k.movie_id
    JOIN r_mov m ON h.movie_id = m.movie_id
    JOIN r_gen g ON k.genres IS NOT DISTINCT FROM g.genres
    JOIN r_yr y ON k.release_year IS NOT DISTINCT FROM y.release_year
    JOIN r_usr u ON h.user_id = u.user_id, r_mu
),
c_error AS (SELECT sqrt(avg((rating - prediction) ^ 2)) AS rmse, count(*) AS n FROM heldout_pred)
