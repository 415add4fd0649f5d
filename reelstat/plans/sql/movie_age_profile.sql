-- uses: valid
SELECT CAST(year(rated_at) - CAST(release_year AS INTEGER) AS INTEGER) AS age_years, avg(rating) AS mean_rating, count(*) AS n_ratings
FROM enriched WHERE rated_at IS NOT NULL AND release_year IS NOT NULL GROUP BY 1
