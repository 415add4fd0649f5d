-- uses: valid, split, model, lists
SELECT recommender, count(*) AS n_users, avg(h / 10) AS precision, avg(h / r) AS recall, avg(gain / ideal) AS ndcg
FROM per_user GROUP BY recommender
