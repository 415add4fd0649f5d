-- uses: valid
SELECT user_id, release_year, avg(rating) AS mean_rating, count(*) AS n FROM enriched GROUP BY user_id, release_year
