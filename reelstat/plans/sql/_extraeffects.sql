x_sides AS (SELECT *, true AS training FROM train UNION ALL SELECT *, false FROM heldout),
x_rows AS (
    SELECT t.*, mu.mu + m.movie_b + g.genre_b + y.relyr_b + u.user_b AS base, year(t.rated_at) AS ry, month(t.rated_at) AS rm
    FROM x_sides t
    JOIN movie_fx m ON t.movie_id = m.movie_id
    JOIN genre_fx g ON t.genres IS NOT DISTINCT FROM g.genres
    JOIN year_fx y ON t.release_year IS NOT DISTINCT FROM y.release_year
    JOIN user_fx u ON t.user_id = u.user_id, mu
),
x_groups AS (
    SELECT rating, base, training, unnest([
        {'candidate': 'rating_month', 'g': to_json([ry, rm])::VARCHAR},
        {'candidate': 'season', 'g': to_json([rm])::VARCHAR},
        {'candidate': 'genre_season', 'g': to_json([genres, rm::VARCHAR])::VARCHAR},
        {'candidate': 'movie_season', 'g': to_json([movie_id, rm])::VARCHAR},
        {'candidate': 'movie_age', 'g': to_json([ry - release_year::BIGINT])::VARCHAR},
        {'candidate': 'user_genre', 'g': to_json([user_id::VARCHAR, genres])::VARCHAR},
        {'candidate': 'user_year', 'g': to_json([user_id::VARCHAR, release_year::VARCHAR])::VARCHAR}
    ], recursive := true)
    FROM x_rows
),
x_effects AS (
    SELECT candidate, g, sum(rating - base) / (count(*) + CASE WHEN candidate LIKE 'user%' THEN 1.5 ELSE 0.3 END) AS effect
    FROM x_groups WHERE training GROUP BY candidate, g
)
