rated AS (SELECT DISTINCT user_id, movie_id FROM train),
candidates AS (
    SELECT f.movie_id, f.n, f.movie_b + g.genre_b + y.relyr_b AS item_b
    FROM movie_fx f
    JOIN (SELECT DISTINCT movie_id, genres, release_year FROM train) t ON t.movie_id = f.movie_id
    JOIN genre_fx g ON g.genres IS NOT DISTINCT FROM t.genres
    JOIN year_fx y ON y.release_year IS NOT DISTINCT FROM t.release_year
    WHERE f.movie_id IN (SELECT movie_id FROM movies)
),
liked AS (
    SELECT DISTINCT user_id, movie_id FROM heldout
    WHERE rating >= 4 AND movie_id IN (SELECT movie_id FROM candidates) AND (user_id, movie_id) NOT IN (SELECT (user_id, movie_id) FROM rated)
),
likers AS (SELECT user_id, count(*) AS r FROM liked GROUP BY user_id),
open_places AS (
    SELECT u.user_id, c.*, mu.mu + c.item_b + f.user_b AS score
    FROM likers u JOIN user_fx f ON f.user_id = u.user_id CROSS JOIN candidates c, mu
    WHERE NOT EXISTS (SELECT 1 FROM rated d WHERE d.user_id = u.user_id AND d.movie_id = c.movie_id)
),
lists AS (
    SELECT 'model' AS recommender, user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS rank FROM open_places
    UNION ALL
    SELECT 'most_rated', user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, movie_id) FROM open_places
),
hits AS (
    SELECT recommender, user_id, count(*) AS h, sum(1 / log2(1 + rank)) AS gain
    FROM lists JOIN liked USING (user_id, movie_id) WHERE rank <= 10 GROUP BY ALL
),
per_user AS (
    SELECT n.recommender, coalesce(h, 0) AS h, r, coalesce(gain, 0) AS gain,
           list_sum(list_transform(range(1, least(10, r) + 1), lambda k: 1 / log2(1 + k))) AS ideal
    FROM (VALUES ('model'), ('most_rated')) n(recommender) CROSS JOIN likers u
    LEFT JOIN hits h ON h.user_id = u.user_id AND h.recommender = n.recommender
)
