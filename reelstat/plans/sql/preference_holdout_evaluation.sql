-- uses: valid, split, model, preftrain
SELECT sqrt(avg((rating - prediction) ^ 2)) AS rmse,
       sqrt(avg((rating - least(greatest(prediction, 0.5), 5.0)) ^ 2)) AS clamped_rmse,
       avg(rating - prediction) AS mean_error,
       count(*) AS n_scored,
       count(*) FILTER (WHERE fallback) AS n_fallback
FROM heldout_pref
