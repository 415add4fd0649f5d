-- uses: valid
SELECT user_id, genres, avg(rating) AS mean_rating, count(*) AS n FROM enriched GROUP BY user_id, genres
