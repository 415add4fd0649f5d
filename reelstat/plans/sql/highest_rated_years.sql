-- uses: valid
SELECT release_year, mean_rating, n FROM (SELECT *, rank() OVER (ORDER BY mean_rating DESC) AS rk FROM (SELECT release_year, avg(rating) AS mean_rating, count(*) AS n FROM enriched GROUP BY release_year)) WHERE rk <= 10
