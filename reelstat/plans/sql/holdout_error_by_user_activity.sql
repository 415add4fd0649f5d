-- uses: valid, split, model
SELECT (1::BIGINT << band) AS min_train_ratings, (1::BIGINT << (band + 1)) - 1 AS max_train_ratings,
       count(DISTINCT user_id) AS n_users, count(*) AS n_scored,
       sqrt(avg((rating - prediction) ^ 2)) AS rmse, avg(rating - prediction) AS mean_error
FROM (
    SELECT h.user_id, h.rating, h.prediction,
           CAST(floor(log2(tn.n_train)) AS INTEGER) AS k0,
           CASE WHEN (1::BIGINT << (k0 + 1)) <= tn.n_train THEN k0 + 1
                WHEN (1::BIGINT << k0) > tn.n_train THEN k0 - 1 ELSE k0 END AS band
    FROM heldout_pred h JOIN (SELECT user_id, count(*) AS n_train FROM train GROUP BY user_id) tn ON h.user_id = tn.user_id
)
GROUP BY band
