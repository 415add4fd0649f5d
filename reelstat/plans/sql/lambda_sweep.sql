-- uses: valid, split, resamples, sharedgrid, sweep
SELECT g.grid_pos, g.lm AS lambda, s.rmse FROM sw_rmse s JOIN grid g ON s.grid_pos = g.grid_pos
