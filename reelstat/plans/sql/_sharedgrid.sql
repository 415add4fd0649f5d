grid AS (
    SELECT CAST(range AS BIGINT) AS grid_pos, CAST(range AS DOUBLE) / 10 AS lm, CAST(range AS DOUBLE) / 10 AS lg,
           CAST(range AS DOUBLE) / 10 AS lu, CAST(range AS DOUBLE) / 10 AS ly
    FROM range(1, 151)
)
