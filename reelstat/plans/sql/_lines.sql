line_parts AS (
    SELECT file_name, line_no, line,
           string_split(regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '::') AS f,
           regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS stripped
    FROM rating_lines
),
line_fields AS (
    SELECT *, trim(f[1], ' ') AS fu, trim(f[2], ' ') AS fm, trim(f[3], ' ') AS fr, trim(f[4], ' ') AS ft FROM line_parts
),
line_checked AS (
    SELECT file_name, line_no, line,
           CASE WHEN regexp_full_match(fu, '[0-9]+') AND TRY_CAST(fu AS BIGINT) >= 1 THEN TRY_CAST(fu AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(fm, '[0-9]+') AND TRY_CAST(fm AS BIGINT) >= 1 THEN TRY_CAST(fm AS BIGINT) END AS movie_id,
           CASE WHEN regexp_full_match(fr, '[0-9]+(\.[0-9]+)?')
                 AND TRY_CAST(fr AS DOUBLE) IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
                THEN TRY_CAST(fr AS DOUBLE) END AS rating,
           CASE WHEN regexp_full_match(ft, '[0-9]+') AND TRY_CAST(ft AS BIGINT) >= 788918400
                 AND TRY_CAST(ft AS BIGINT) < 1262304000 THEN to_timestamp(TRY_CAST(ft AS BIGINT)) END AS rated_at,
           stripped, len(f) AS n_fields
    FROM line_fields
),
line_result AS (
    SELECT *,
           CASE WHEN stripped = '' THEN 'empty'
                WHEN n_fields <> 4 THEN 'field_count'
                WHEN user_id IS NULL THEN 'bad_user'
                WHEN movie_id IS NULL THEN 'bad_movie'
                WHEN rating IS NULL THEN 'bad_rating'
                WHEN rated_at IS NULL THEN 'bad_time' END AS reason
    FROM line_checked
),
loaded AS (
    SELECT file_name, line_no, user_id, movie_id, rating, rated_at FROM line_result WHERE reason IS NULL
)
