t_rows AS (
    SELECT s.user_id, s.movie_id, s.rating, a.genres, a.release_year
    FROM side s LEFT JOIN attrs a ON s.movie_id = a.movie_id WHERE s.resample = 2
),
sw_m AS (
    SELECT g.grid_pos, t.movie_id, sum(t.rating - mu_tr.mu) / (count(*) + g.lm) AS movie_b
    FROM t_rows t, mu_tr, grid g GROUP BY g.grid_pos, g.lm, t.movie_id
),
sw_r AS (SELECT m.grid_pos, t.*, m.movie_b FROM t_rows t JOIN sw_m m ON t.movie_id = m.movie_id),
sw_g AS (
    SELECT r.grid_pos, r.genres, sum(r.rating - mu_tr.mu - r.movie_b) / (count(*) + g.lg) AS genre_b
    FROM sw_r r JOIN grid g ON r.grid_pos = g.grid_pos, mu_tr GROUP BY r.grid_pos, r.genres, g.lg
),
sw_u AS (
    SELECT r.grid_pos, r.user_id, sum(r.rating - mu_tr.mu - r.movie_b) / (count(*) + g.lu) AS user_b
    FROM sw_r r JOIN grid g ON r.grid_pos = g.grid_pos, mu_tr GROUP BY r.grid_pos, r.user_id, g.lu
),
sw_y AS (
    SELECT r.grid_pos, r.release_year, sum(r.rating - mu_tr.mu - r.movie_b) / (count(*) + g.ly) AS relyr_b
    FROM sw_r r JOIN grid g ON r.grid_pos = g.grid_pos, mu_tr GROUP BY r.grid_pos, r.release_year, g.ly
),
sw_err AS (
    SELECT r.grid_pos, r.rating - (mu_tr.mu + r.movie_b + gg.genre_b + u.user_b + y.relyr_b) AS err
    FROM sw_r r
    JOIN sw_g gg ON r.grid_pos = gg.grid_pos AND r.genres IS NOT DISTINCT FROM gg.genres
    JOIN sw_u u ON r.grid_pos = u.grid_pos AND r.user_id = u.user_id
    JOIN sw_y y ON r.grid_pos = y.grid_pos AND r.release_year IS NOT DISTINCT FROM y.release_year, mu_tr
),
sw_rmse AS (SELECT grid_pos, sqrt(avg(err * err)) AS rmse FROM sw_err GROUP BY grid_pos)
