-- uses: valid
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at,
       count(*) > 200 AS is_active
FROM valid GROUP BY user_id
