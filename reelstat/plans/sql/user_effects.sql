-- uses: valid, split, model
SELECT user_id, user_b, n FROM user_fx
