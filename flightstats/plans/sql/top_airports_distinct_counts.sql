-- uses: cte_clean_extract_flights
-- The ten highest distinct movement counts of valid airports, each with the greatest airport holding it.
moves AS (
  SELECT origin AS airport FROM flights WHERE length(origin) = 3
  UNION ALL
  SELECT dest FROM flights WHERE length(dest) = 3
),
counts AS (
  SELECT airport, COUNT(*) AS flights FROM moves GROUP BY airport
),
distinct_counts AS (
  SELECT max(airport) AS airport, flights FROM counts GROUP BY flights
),
ranked AS (
  SELECT airport, flights, CAST(ROW_NUMBER() OVER (ORDER BY flights DESC) AS INTEGER) AS rank
  FROM distinct_counts
)
SELECT * FROM ranked WHERE rank <= 10
