-- Occurrences of each non-empty, non-null value under each key per kind of list file.
WITH split AS (
  SELECT regexp_extract(file_name, '(?:^|/)lists/([^/]+)/[^/]*$', 1) AS kind,
         substr(line, 1, strpos(line, chr(9)) - 1) AS key,
         string_split(substr(line, strpos(line, chr(9)) + 1), ',') AS t
  FROM list_lines WHERE strpos(line, chr(9)) > 0
),
items AS (
  SELECT kind, key, unnest(CASE WHEN t[len(t)] = '' THEN list_slice(t, 1, len(t) - 1) ELSE t END) AS item
  FROM split
)
SELECT kind, key, item, COUNT(*) AS flights FROM items
WHERE item <> '' AND item <> 'null'
GROUP BY kind, key, item
