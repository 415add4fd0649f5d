-- uses: valid, split, resamples, productgrid, sweep
SELECT g.grid_pos, g.lm AS movie_lambda, g.lg AS genre_lambda, g.lu AS user_lambda, g.ly AS year_lambda, s.rmse FROM sw_rmse s JOIN grid g ON s.grid_pos = g.grid_pos
