-- Count lines that are not valid key-and-count lines, with file name, line number and text.
SELECT file_name, line_no, line
FROM (SELECT file_name, line_no, line, string_split(line, chr(9)) AS p FROM count_lines)
WHERE NOT coalesce(len(p) = 2 AND length(p[1]) > 0 AND regexp_full_match(p[2], '[0-9]+')
                   AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL, false)
