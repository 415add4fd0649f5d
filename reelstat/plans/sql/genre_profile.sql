-- uses: valid
SELECT genres, avg(rating) AS mean_rating, count(*) AS n FROM enriched GROUP BY genres
