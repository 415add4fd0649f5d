-- uses: valid, sampled
SELECT user_id, release_year, avg(rating) AS mean_rating, count(*) AS n FROM mine GROUP BY user_id, release_year
