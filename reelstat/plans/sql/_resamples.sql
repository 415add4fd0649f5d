tr_rows AS (
    SELECT row_number() OVER (ORDER BY txt) AS rid, user_id, movie_id, rating, rated_at, txt
    FROM split WHERE split = 'train'
),
tr_q AS (SELECT quantile_cont(rating, [0.25, 0.5, 0.75]) AS qs, min(rating) AS lo FROM tr_rows),
tr_cuts AS (
    SELECT cut, row_number() OVER (ORDER BY cut) AS cut_no
    FROM (SELECT DISTINCT unnest(qs) AS cut, lo FROM tr_q) WHERE cut > lo
),
tr_strat AS (
    SELECT t.*, coalesce((SELECT min(c.cut_no) FROM tr_cuts c WHERE t.rating <= c.cut), (SELECT count(*) FROM tr_cuts) + 1) AS stratum
    FROM tr_rows t
),
rs AS (SELECT CAST(range AS INTEGER) AS resample FROM range(1, 11)),
rs_num AS (
    SELECT rs.resample, t.*,
           row_number() OVER (PARTITION BY rs.resample, t.stratum
                              ORDER BY md5('25:' || CAST(rs.resample AS VARCHAR) || ':' || t.txt), t.rid) AS rn,
           count(*) OVER (PARTITION BY rs.resample, t.stratum) AS ns
    FROM rs, tr_strat t
),
drawn_rs AS (SELECT * FROM rs_num WHERE rn <= (ns + 9) // 10),
side AS (
    SELECT rs.resample, t.rid, t.user_id, t.movie_id, t.rating, t.rated_at
    FROM rs, tr_rows t
    WHERE NOT EXISTS (SELECT 1 FROM drawn_rs d WHERE d.resample = rs.resample AND d.rid = t.rid)
),
mu_tr AS (SELECT avg(rating) AS mu FROM tr_rows)
