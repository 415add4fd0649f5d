-- uses: valid, split, resamples, rsref03
SELECT avg(rmse) AS mean_rmse, min(rmse) AS min_rmse, max(rmse) AS max_rmse, CAST(count(*) AS INTEGER) AS n_resamples
FROM (SELECT resample, sqrt(avg((rating - prediction) ^ 2)) AS rmse FROM r_pred GROUP BY resample)
