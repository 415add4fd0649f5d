-- uses: valid
SELECT user_id, count(*) AS n_ratings FROM valid GROUP BY user_id HAVING count(*) > 200
