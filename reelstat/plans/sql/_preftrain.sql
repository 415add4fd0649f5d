t_movie AS (SELECT movie_id, sum(rating - mu) AS s, count(*) AS n FROM train, mu GROUP BY movie_id),
t_genre AS (SELECT genres, sum(rating - mu) AS s, avg(rating) AS m, count(*) AS n FROM train, mu GROUP BY genres),
t_greg AS (SELECT genres, m + s / (n + 60) AS genre_reg FROM t_genre),
t_ug AS (
    SELECT t.user_id, t.genres, sum(t.rating - g.genre_reg) / (count(*) + 1.5) AS genre_b
    FROM train t JOIN t_greg g ON t.genres IS NOT DISTINCT FROM g.genres GROUP BY t.user_id, t.genres
),
t_ymean AS (SELECT release_year, avg(rating) AS release_mean FROM train GROUP BY release_year),
t_uy AS (
    SELECT t.user_id, t.release_year, sum(t.rating - y.release_mean) / (count(*) + 1.5) AS relyr_b
    FROM train t JOIN t_ymean y ON t.release_year IS NOT DISTINCT FROM y.release_year GROUP BY t.user_id, t.release_year
),
heldout_pref AS (
    SELECT h.rating,
           mu.mu + coalesce(pm.s / (pm.n + 60), 0) + coalesce(ug.genre_b, 0) + coalesce(uy.relyr_b, 0) AS prediction,
           pm.movie_id IS NULL OR ug.user_id IS NULL OR uy.user_id IS NULL AS fallback
    FROM heldout h
    LEFT JOIN t_movie pm ON h.movie_id = pm.movie_id
    LEFT JOIN t_ug ug ON h.user_id = ug.user_id AND h.genres IS NOT DISTINCT FROM ug.genres
    LEFT JOIN t_uy uy ON h.user_id = uy.user_id AND h.release_year IS NOT DISTINCT FROM uy.release_year, mu
)
