-- uses: valid
SELECT e.user_id, e.movie_id, e.rating, e.genres, s.user_genre_mean, s.user_genre_n
FROM enriched e JOIN (
    SELECT user_id, genres, avg(rating) AS user_genre_mean, count(*) AS user_genre_n FROM enriched GROUP BY user_id, genres
) s ON e.user_id = s.user_id AND e.genres IS NOT DISTINCT FROM s.genres
