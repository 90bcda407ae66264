-- uses: cte_valid_counts
-- Per kind and group of composite keys, the ten items with the highest merged count.
parts AS (
  SELECT kind, flights,
         CASE WHEN strpos(key, '-') > 0 THEN substr(key, 1, strpos(key, '-') - 1) ELSE key END AS origin,
         CASE WHEN strpos(key, '-') > 0 THEN substr(key, strpos(key, '-') + 1) END AS rest
  FROM merged_counts
  WHERE kind IN ('origin_carrier', 'route', 'route_carrier')
    AND NOT list_contains(string_split(key, '-'), 'null')
),
items AS (
  SELECT kind, flights,
         CASE WHEN kind = 'route_carrier'
              THEN origin || '-' || CASE WHEN strpos(rest, '--') > 0 THEN substr(rest, 1, strpos(rest, '--') - 1) ELSE rest END
              ELSE origin END AS grp,
         CASE WHEN kind = 'route' THEN rest
              WHEN kind = 'origin_carrier' THEN rest
              WHEN strpos(rest, '--') > 0 THEN substr(rest, strpos(rest, '--') + 2) END AS item
  FROM parts
),
ranked AS (
  SELECT kind, grp, item, flights,
         CAST(ROW_NUMBER() OVER (PARTITION BY kind, grp ORDER BY flights DESC, item) AS INTEGER) AS rank
  FROM items WHERE item IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 10
