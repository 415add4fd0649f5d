-- uses: valid, split, resamples, rspreset
SELECT resample, sqrt(avg((rating - prediction) ^ 2)) AS rmse, count(*) AS n_scored FROM r_pred GROUP BY resample
