train AS (
    SELECT s.user_id, s.movie_id, s.rating, s.rated_at, a.genres, a.release_year
    FROM split s LEFT JOIN attrs a ON s.movie_id = a.movie_id
    WHERE s.split = 'train'
),
heldout AS (
    SELECT s.user_id, s.movie_id, s.rating, s.rated_at, a.genres, a.release_year
    FROM split s LEFT JOIN attrs a ON s.movie_id = a.movie_id
    WHERE s.split = 'validation'
),
mu AS (SELECT avg(rating) AS mu, count(*) AS n_train FROM train),
movie_fx AS (
    SELECT movie_id, sum(rating - mu) / (count(*) + 0.3) AS movie_b, count(*) AS n
    FROM train, mu GROUP BY movie_id
),
resid AS (
    SELECT t.*, m.movie_b, mu.mu FROM train t JOIN movie_fx m ON t.movie_id = m.movie_id, mu
),
genre_fx AS (
    SELECT genres, sum(rating - mu - movie_b) / (count(*) + 0.3) AS genre_b, count(*) AS n FROM resid GROUP BY genres
),
user_fx AS (
    SELECT user_id, sum(rating - mu - movie_b) / (count(*) + 0.3) AS user_b, count(*) AS n FROM resid GROUP BY user_id
),
year_fx AS (
    SELECT release_year, sum(rating - mu - movie_b) / (count(*) + 0.3) AS relyr_b, count(*) AS n FROM resid GROUP BY release_year
),
train_pred AS (
    SELECT t.*, least(greatest(mu.mu + m.movie_b + g.genre_b + y.relyr_b + u.user_b, 0.5), 5.0) AS prediction
    FROM train t
    JOIN movie_fx m ON t.movie_id = m.movie_id
    JOIN genre_fx g ON t.genres IS NOT DISTINCT FROM g.genres
    JOIN year_fx y ON t.release_year IS NOT DISTINCT FROM y.release_year
    JOIN user_fx u ON t.user_id = u.user_id, mu
),
heldout_pred AS (
    SELECT h.*, least(greatest(mu.mu + m.movie_b + g.genre_b + y.relyr_b + u.user_b, 0.5), 5.0) AS prediction
    FROM heldout h
    JOIN movie_fx m ON h.movie_id = m.movie_id
    JOIN genre_fx g ON h.genres IS NOT DISTINCT FROM g.genres
    JOIN year_fx y ON h.release_year IS NOT DISTINCT FROM y.release_year
    JOIN user_fx u ON h.user_id = u.user_id, mu
)
