-- uses: lines
SELECT file_name, line_no, line, reason FROM line_result WHERE reason IS NOT NULL
