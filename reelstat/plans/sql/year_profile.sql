-- uses: valid
SELECT release_year, avg(rating) AS mean_rating, count(*) AS n FROM enriched GROUP BY release_year
