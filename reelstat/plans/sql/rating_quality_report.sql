-- uses: valid
SELECT 'null_movie' AS problem, count(*) FILTER (WHERE movie_id IS NULL) AS n_rows FROM ratings
UNION ALL SELECT 'null_rating', count(*) FILTER (WHERE rating IS NULL) FROM ratings
UNION ALL SELECT 'nan_rating', count(*) FILTER (WHERE isnan(rating)) FROM ratings
UNION ALL SELECT 'out_of_range', count(*) FILTER (WHERE NOT isnan(rating) AND (rating < 0.5 OR rating > 5)) FROM ratings
UNION ALL SELECT 'off_grid', count(*) FILTER (WHERE NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
                                              AND rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) FROM ratings
UNION ALL SELECT 'null_rated_at', count(*) FILTER (WHERE rated_at IS NULL) FROM ratings
UNION ALL SELECT 'unknown_movie', count(*) FILTER (WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)) FROM ratings
UNION ALL SELECT 'repeated_row', coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM ratings GROUP BY user_id, movie_id, rating, rated_at)
UNION ALL SELECT 'repeated_pair', coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM valid GROUP BY user_id, movie_id)
