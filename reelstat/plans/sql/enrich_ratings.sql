-- uses: valid
SELECT * FROM enriched
