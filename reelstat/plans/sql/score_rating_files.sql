-- uses: valid, split, model, lines
SELECT l.file_name, l.line_no, l.user_id, l.movie_id, l.rating,
       least(greatest(mu.mu + m.movie_b + g.genre_b + y.relyr_b + u.user_b, 0.5), 5.0) AS prediction,
       l.rating - least(greatest(mu.mu + m.movie_b + g.genre_b + y.relyr_b + u.user_b, 0.5), 5.0) AS error
FROM loaded l
LEFT JOIN attrs a ON l.movie_id = a.movie_id
JOIN movie_fx m ON l.movie_id = m.movie_id
JOIN genre_fx g ON a.genres IS NOT DISTINCT FROM g.genres
JOIN year_fx y ON a.release_year IS NOT DISTINCT FROM y.release_year
JOIN user_fx u ON l.user_id = u.user_id, mu
