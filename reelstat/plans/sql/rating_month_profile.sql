-- uses: valid
SELECT CAST(date_trunc('month', rated_at) AS DATE) AS month, avg(rating) AS mean_rating, count(*) AS n_ratings,
       avg(CASE WHEN rating <> floor(rating) THEN 1.0 ELSE 0.0 END) AS half_star_share
FROM valid WHERE rated_at IS NOT NULL GROUP BY 1
