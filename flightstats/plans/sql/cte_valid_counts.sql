-- The valid lines of the count files: exactly one tab, a non-empty key and a
-- count of digits that fits a bigint; kind is the folder after counts/.
count_parts AS (
  SELECT file_name, line_no, line, string_split(line, chr(9)) AS p FROM count_lines
),
valid_counts AS (
  SELECT file_name, line_no,
         regexp_extract(file_name, '(?:^|/)counts/([^/]+)/[^/]*$', 1) AS kind,
         p[1] AS key, TRY_CAST(p[2] AS BIGINT) AS flights
  FROM count_parts
  WHERE len(p) = 2 AND length(p[1]) > 0 AND regexp_full_match(p[2], '[0-9]+')
    AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
),
merged_counts AS (
  SELECT kind, key, CAST(SUM(flights) AS BIGINT) AS flights FROM valid_counts GROUP BY kind, key
),
split_counts AS (
  SELECT file_name, line_no, kind, key, flights,
         CASE WHEN strpos(key, '-') > 0 THEN substr(key, 1, strpos(key, '-') - 1) ELSE key END AS origin,
         CASE WHEN strpos(key, '-') > 0 THEN substr(key, strpos(key, '-') + 1) END AS rest
  FROM valid_counts
)
