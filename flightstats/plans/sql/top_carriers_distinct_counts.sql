-- uses: cte_clean_extract_flights
-- The ten highest distinct strict on-time arrival counts, each with the greatest carrier holding it.
counts AS (
  SELECT carrier, COUNT(*) AS flights
  FROM flights
  WHERE carrier IS NOT NULL AND arr_delay > -1 AND arr_delay < 1
  GROUP BY carrier
),
distinct_counts AS (
  SELECT max(carrier) AS carrier, flights FROM counts GROUP BY flights
),
ranked AS (
  SELECT carrier, flights, CAST(ROW_NUMBER() OVER (ORDER BY flights DESC) AS INTEGER) AS rank
  FROM distinct_counts
)
SELECT * FROM ranked WHERE rank <= 10
