-- uses: valid, split, resamples, pref
SELECT resample, sqrt(avg((rating - prediction) ^ 2)) AS rmse, count(*) AS n_scored FROM p_pred GROUP BY resample
