-- uses: valid
SELECT * FROM (SELECT genres, avg(rating) AS mean_rating, count(*) AS n FROM enriched GROUP BY genres) WHERE mean_rating > 4.2 OR mean_rating < 2
