-- uses: valid, split, resamples, pref
, pgrid AS (
    SELECT 'data' AS sweep, CAST(5 * range AS DOUBLE) AS ld, 3.0 AS lu FROM range(1, 31)
    UNION ALL SELECT 'user', 60.0, CAST(range AS DOUBLE) / 2 FROM range(1, 31)
),
ps_movie AS (SELECT g.sweep, g.ld, g.lu, pm.movie_id, pm.s / (pm.n + g.ld) AS movie_b FROM p_movie pm, pgrid g),
ps_greg AS (SELECT g.sweep, g.ld, g.lu, pg.genres, pg.m + pg.s / (pg.n + g.ld) AS genre_reg FROM p_genre pg, pgrid g),
ps_ug AS (
    SELECT r.sweep, r.ld, r.lu, p.user_id, p.genres, sum(p.rating - r.genre_reg) / (count(*) + r.lu) AS genre_b
    FROM p_rows p JOIN ps_greg r ON p.genres IS NOT DISTINCT FROM r.genres
    GROUP BY r.sweep, r.ld, r.lu, p.user_id, p.genres
),
ps_uy AS (SELECT g.sweep, g.ld, g.lu, u.user_id, u.release_year, u.s / (u.n + g.lu) AS relyr_b FROM p_uyrs u, pgrid g),
ps_err AS (
    SELECT m.sweep, m.ld, m.lu, p.rating - (mu_tr.mu + m.movie_b + ug.genre_b + uy.relyr_b) AS err
    FROM p_rows p
    JOIN ps_movie m ON p.movie_id = m.movie_id
    JOIN ps_ug ug ON ug.sweep = m.sweep AND ug.ld = m.ld AND ug.lu = m.lu AND ug.user_id = p.user_id AND ug.genres IS NOT DISTINCT FROM p.genres
    JOIN ps_uy uy ON uy.sweep = m.sweep AND uy.ld = m.ld AND uy.lu = m.lu AND uy.user_id = p.user_id AND uy.release_year IS NOT DISTINCT FROM p.release_year,
    mu_tr
)
SELECT sweep, ld AS lambda_data, lu AS lambda_user, sqrt(avg(err * err)) AS rmse, count(*) AS n_scored FROM ps_err GROUP BY sweep, ld, lu
