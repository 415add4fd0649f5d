-- uses: lines
SELECT user_id, movie_id, rating, rated_at FROM ratings
UNION ALL
SELECT DISTINCT l.user_id, l.movie_id, l.rating, l.rated_at FROM loaded l
WHERE NOT EXISTS (
    SELECT 1 FROM ratings r
    WHERE r.user_id IS NOT DISTINCT FROM l.user_id AND r.movie_id IS NOT DISTINCT FROM l.movie_id
      AND r.rating IS NOT DISTINCT FROM l.rating AND r.rated_at IS NOT DISTINCT FROM l.rated_at
)
