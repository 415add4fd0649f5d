grid_v AS (SELECT unnest([0.5, 2.0, 3.5, 5.0, 6.5]) AS v),
grid AS (
    SELECT row_number() OVER (ORDER BY a.v, b.v, c.v, d.v) AS grid_pos, a.v AS lm, b.v AS lg, c.v AS lu, d.v AS ly
    FROM grid_v a, grid_v b, grid_v c, grid_v d
)
