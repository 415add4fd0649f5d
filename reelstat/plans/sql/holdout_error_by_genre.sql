-- uses: valid, split, model
SELECT genres, sqrt(avg((rating - prediction) ^ 2)) AS rmse, avg(rating - prediction) AS mean_error, count(*) AS n_scored
FROM heldout_pred GROUP BY genres
