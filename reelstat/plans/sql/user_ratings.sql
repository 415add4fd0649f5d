-- uses: valid, sampled
SELECT * FROM mine
