cut_q AS (
    SELECT quantile_cont(rating, [0.25, 0.5, 0.75]) AS qs, min(rating) AS lo FROM valid
),
cuts AS (
    SELECT cut, CAST(row_number() OVER (ORDER BY cut) AS INTEGER) AS cut_no
    FROM (SELECT DISTINCT unnest(qs) AS cut, lo FROM cut_q) WHERE cut > lo
),
texted AS (
    SELECT v.*,
           CAST(v.user_id AS VARCHAR) || '::' || CAST(v.movie_id AS VARCHAR) || '::' || printf('%.1f', v.rating)
             || '::' || coalesce(CAST(CAST(epoch(v.rated_at) AS BIGINT) AS VARCHAR), '') AS txt,
           coalesce((SELECT min(c.cut_no) FROM cuts c WHERE v.rating <= c.cut), (SELECT count(*) FROM cuts) + 1) AS stratum
    FROM valid v
),
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY stratum ORDER BY md5('1:1:' || txt), txt) AS rn,
           count(*) OVER (PARTITION BY stratum) AS n_stratum
    FROM texted
),
drawn AS (
    SELECT *, rn <= (n_stratum + 9) // 10 AS is_drawn FROM numbered
),
kept_users AS (SELECT DISTINCT user_id FROM drawn WHERE NOT is_drawn),
kept_movies AS (SELECT DISTINCT movie_id FROM drawn WHERE NOT is_drawn),
flagged AS (
    SELECT d.*,
           d.is_drawn AND d.user_id NOT IN (SELECT user_id FROM kept_users) AS cold_user,
           d.is_drawn AND d.movie_id NOT IN (SELECT movie_id FROM kept_movies) AS cold_movie
    FROM drawn d
),
split AS (
    SELECT user_id, movie_id, rating, rated_at, txt, cold_user, cold_movie, is_drawn,
           CASE WHEN is_drawn AND NOT cold_user AND NOT cold_movie THEN 'validation' ELSE 'train' END AS split
    FROM flagged
)
