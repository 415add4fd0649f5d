-- uses: valid, split, model
SELECT sqrt(avg((rating - prediction) ^ 2)) AS rmse, count(*) AS n_scored FROM train_pred
