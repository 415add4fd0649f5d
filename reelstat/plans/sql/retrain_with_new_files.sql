-- uses: valid, split, model, lines, movielines, retrained
SELECT 'current' AS model, mu.mu, mu.n_train, c.rmse AS validation_rmse, c.n AS n_scored, c.rmse <= r.rmse AS published
FROM mu, c_error c, r_error r
UNION ALL
SELECT 'retrained', r_mu.mu, r_mu.n_train, r.rmse, r.n, r.rmse < c.rmse FROM r_mu, c_error c, r_error r
