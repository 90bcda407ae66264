-- One row per listed value of every list line with a tab; the empty token after a final comma is dropped.
WITH split AS (
  SELECT file_name, line_no,
         regexp_extract(file_name, '(?:^|/)lists/([^/]+)/[^/]*$', 1) AS kind,
         substr(line, 1, strpos(line, chr(9)) - 1) AS key,
         string_split(substr(line, strpos(line, chr(9)) + 1), ',') AS t
  FROM list_lines WHERE strpos(line, chr(9)) > 0
),
lists AS (
  SELECT file_name, line_no, kind, key,
         CASE WHEN t[len(t)] = '' THEN list_slice(t, 1, len(t) - 1) ELSE t END AS v
  FROM split
)
SELECT file_name, line_no, kind, key, CAST(pos AS INTEGER) AS pos, v[pos] AS item
FROM (SELECT *, generate_subscripts(v, 1) AS pos FROM lists)
