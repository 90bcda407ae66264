-- uses: cte_clean_extract_flights
-- Per origin, the ten highest distinct on-time departure counts, each with its smallest carrier.
counts AS (
  SELECT origin, carrier, COUNT(*) AS flights
  FROM flights
  WHERE origin IS NOT NULL AND carrier IS NOT NULL AND dep_delay BETWEEN -1 AND 1
  GROUP BY origin, carrier
),
distinct_counts AS (
  SELECT origin, min(carrier) AS carrier, flights FROM counts GROUP BY origin, flights
),
ranked AS (
  SELECT origin, carrier, flights,
         CAST(ROW_NUMBER() OVER (PARTITION BY origin ORDER BY flights DESC) AS INTEGER) AS rank
  FROM distinct_counts
)
SELECT * FROM ranked WHERE rank <= 10
