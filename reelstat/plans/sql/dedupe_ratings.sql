-- uses: valid
SELECT user_id, movie_id, rating, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rk FROM valid
) WHERE rk = 1
