valid AS (
    SELECT user_id, movie_id, rating, rated_at
    FROM ratings
    WHERE movie_id IS NOT NULL
      AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
),
attrs AS (
    SELECT movie_id, title, genres,
           nullif(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS release_year
    FROM movies
),
enriched AS (
    SELECT v.user_id, v.movie_id, v.rating, v.rated_at, a.title, a.genres, a.release_year
    FROM valid v LEFT JOIN attrs a ON v.movie_id = a.movie_id
)
