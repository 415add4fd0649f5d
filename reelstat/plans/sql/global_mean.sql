-- uses: valid, split, model
SELECT mu, n_train FROM mu
