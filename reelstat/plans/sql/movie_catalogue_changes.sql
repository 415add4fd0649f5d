-- uses: movielines
SELECT coalesce(o.movie_id, n.movie_id) AS movie_id,
       CASE WHEN o.movie_id IS NULL THEN 'added' WHEN n.movie_id IS NULL THEN 'dropped' ELSE 'changed' END AS status,
       o.title AS old_title, n.title AS new_title, o.genres AS old_genres, n.genres AS new_genres
FROM movies o FULL OUTER JOIN release n ON o.movie_id = n.movie_id
WHERE o.movie_id IS NULL OR n.movie_id IS NULL
   OR o.title IS DISTINCT FROM n.title OR o.genres IS DISTINCT FROM n.genres
