-- uses: cte_valid_counts
-- Per kind, the ten keys with the highest merged count, keys with a null part left out.
ranked AS (
  SELECT kind, key, flights,
         CAST(ROW_NUMBER() OVER (PARTITION BY kind ORDER BY flights DESC, key) AS INTEGER) AS rank
  FROM merged_counts
  WHERE NOT list_contains(string_split(key, '-'), 'null')
)
SELECT * FROM ranked WHERE rank <= 10
