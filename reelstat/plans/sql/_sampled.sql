sampled AS (
    SELECT user_id FROM (SELECT user_id, count(*) AS n_ratings FROM valid GROUP BY user_id HAVING count(*) > 200)
    ORDER BY md5('23:' || CAST(user_id AS VARCHAR)), user_id LIMIT 1
),
mine AS (SELECT * FROM enriched WHERE user_id IN (SELECT user_id FROM sampled))
