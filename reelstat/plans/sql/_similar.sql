latest AS (
    SELECT user_id, movie_id, rating FROM valid
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
),
centred AS (SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS d FROM latest),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS n_common,
           sum(a.d * b.d) AS products, sum(a.d * a.d) AS squares_a, sum(b.d * b.d) AS squares_b
    FROM centred a JOIN centred b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    WHERE a.movie_id IN (SELECT movie_id FROM movies) AND b.movie_id IN (SELECT movie_id FROM movies)
    GROUP BY ALL
),
scored AS (
    SELECT *, products / sqrt(squares_a * squares_b) * n_common / (n_common + 60) AS similarity
    FROM pairs WHERE squares_a > 0 AND squares_b > 0
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_movie_id) AS rank
    FROM scored WHERE round(similarity, 9) > 0
)
