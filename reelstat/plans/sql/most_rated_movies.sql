-- uses: valid
SELECT movie_id, title, n_ratings, mean_rating FROM (
    SELECT movie_id, any_value(title) AS title, count(*) AS n_ratings, avg(rating) AS mean_rating,
           rank() OVER (ORDER BY count(*) DESC) AS rk
    FROM enriched GROUP BY movie_id
) WHERE rk <= 10
