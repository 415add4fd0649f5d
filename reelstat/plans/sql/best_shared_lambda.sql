-- uses: valid, split, resamples, sharedgrid, sweep
SELECT g.grid_pos, g.lm AS lambda, s.rmse FROM sw_rmse s JOIN grid g ON s.grid_pos = g.grid_pos
WHERE s.rmse IS NOT NULL AND NOT isnan(s.rmse)
ORDER BY round(s.rmse, CAST(11 - floor(log10(s.rmse)) AS INTEGER)), g.grid_pos LIMIT 1
