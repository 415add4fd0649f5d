-- uses: valid
SELECT genres, mean_rating, n FROM (SELECT *, rank() OVER (ORDER BY mean_rating DESC) AS rk FROM (SELECT genres, avg(rating) AS mean_rating, count(*) AS n FROM enriched GROUP BY genres)) WHERE rk <= 10
