-- uses: valid
SELECT CAST(rated_at AS DATE) AS day, count(*) AS n_ratings, avg(rating) AS mean_rating,
       count(DISTINCT user_id) AS n_users
FROM valid WHERE rated_at IS NOT NULL GROUP BY 1
