-- uses: valid, split, model
SELECT mu.mu, mu.n_train,
       (SELECT sqrt(avg((rating - prediction) ^ 2)) FROM train_pred) AS training_rmse,
       (SELECT count(*) FROM train_pred) AS n_train_scored,
       (SELECT sqrt(avg((rating - prediction) ^ 2)) FROM heldout_pred) AS validation_rmse,
       (SELECT count(*) FROM heldout_pred) AS n_validation_scored,
       (SELECT sqrt(avg((h.rating - mu.mu) ^ 2)) FROM heldout h) AS mu_only_rmse
FROM mu
