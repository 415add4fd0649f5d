movie_text AS (
    SELECT line_no,
           regexp_replace(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END, '[\r\n]+$', '') AS text
    FROM movie_lines
),
movie_split1 AS (
    SELECT line_no, text, instr(text, '::') AS p1 FROM movie_text WHERE text <> ''
),
movie_split2 AS (
    SELECT line_no, text, p1,
           CASE WHEN p1 = 0 THEN text ELSE substr(text, 1, p1 - 1) END AS id_text,
           CASE WHEN p1 = 0 THEN NULL ELSE substr(text, p1 + 2) END AS rest
    FROM movie_split1
),
parsed_movies AS (
    SELECT line_no,
           CASE WHEN TRY_CAST(id_text AS DECIMAL(38, 9)) = floor(TRY_CAST(id_text AS DECIMAL(38, 9)))
                THEN TRY_CAST(TRY_CAST(id_text AS DECIMAL(38, 9)) AS BIGINT) END AS movie_id,
           CASE WHEN rest IS NULL THEN ''
                WHEN instr(rest, '::') = 0 THEN rest
                ELSE substr(rest, 1, instr(rest, '::') - 1) END AS title,
           CASE WHEN rest IS NULL OR instr(rest, '::') = 0 THEN '' ELSE substr(rest, instr(rest, '::') + 2) END AS genres
    FROM movie_split2
),
release AS (
    SELECT movie_id, title, genres FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) AS rk
        FROM parsed_movies WHERE movie_id IS NOT NULL
    ) WHERE rk = 1
)
