-- uses: valid, split, model, extraeffects
SELECT c.candidate, count(DISTINCT CASE WHEN training THEN g END) AS n_groups,
       sqrt(avg((rating - least(greatest(base + coalesce(effect, 0), 0.5), 5.0)) ^ 2) FILTER (training)) AS training_rmse,
       sqrt(avg((rating - least(greatest(base + coalesce(effect, 0), 0.5), 5.0)) ^ 2) FILTER (NOT training)) AS validation_rmse,
       count(*) FILTER (NOT training AND effect IS NULL) AS n_unseen
FROM x_groups c LEFT JOIN x_effects e USING (candidate, g) GROUP BY c.candidate
UNION ALL
SELECT 'none', 0, sqrt(avg((rating - least(greatest(base, 0.5), 5.0)) ^ 2) FILTER (training)),
       sqrt(avg((rating - least(greatest(base, 0.5), 5.0)) ^ 2) FILTER (NOT training)), 0
FROM x_rows
