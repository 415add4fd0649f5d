p_rows AS (SELECT s.user_id, s.movie_id, s.rating, a.genres, a.release_year FROM side s LEFT JOIN attrs a ON s.movie_id = a.movie_id WHERE s.resample = 1),
p_movie AS (SELECT movie_id, sum(rating - mu) AS s, avg(rating) AS m, count(*) AS n FROM p_rows, mu_tr GROUP BY movie_id),
p_genre AS (SELECT genres, sum(rating - mu) AS s, avg(rating) AS m, count(*) AS n FROM p_rows, mu_tr GROUP BY genres),
p_greg AS (SELECT genres, m + s / (n + 60) AS genre_reg FROM p_genre),
p_ug AS (
    SELECT p.user_id, p.genres, sum(p.rating - g.genre_reg) / (count(*) + 1.5) AS genre_b
    FROM p_rows p JOIN p_greg g ON p.genres IS NOT DISTINCT FROM g.genres GROUP BY p.user_id, p.genres
),
p_ymean AS (SELECT release_year, avg(rating) AS release_mean FROM p_rows GROUP BY release_year),
p_uyrs AS (
    SELECT p.user_id, p.release_year, sum(p.rating - y.release_mean) AS s, avg(p.rating) AS m, count(*) AS n
    FROM p_rows p JOIN p_ymean y ON p.release_year IS NOT DISTINCT FROM y.release_year GROUP BY p.user_id, p.release_year
),
p_uy AS (SELECT user_id, release_year, s / (n + 1.5) AS relyr_b FROM p_uyrs),
p_pred AS (
    SELECT d.resample, d.user_id, d.movie_id, d.rating,
           mu_tr.mu + pm.s / (pm.n + 60) + ug.genre_b + uy.relyr_b AS prediction
    FROM drawn_rs d LEFT JOIN attrs a ON d.movie_id = a.movie_id
    JOIN p_movie pm ON d.movie_id = pm.movie_id
    JOIN p_ug ug ON d.user_id = ug.user_id AND a.genres IS NOT DISTINCT FROM ug.genres
    JOIN p_uy uy ON d.user_id = uy.user_id AND a.release_year IS NOT DISTINCT FROM uy.release_year, mu_tr
)
