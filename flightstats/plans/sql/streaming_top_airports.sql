-- uses: cte_clean_extract_flights
-- The ten airports with the most movements, as the stream keeps them.
moves AS (
  SELECT origin AS airport FROM flights WHERE length(origin) = 3
  UNION ALL
  SELECT dest FROM flights WHERE length(dest) = 3
),
ranked AS (
  SELECT airport, COUNT(*) AS flights,
         CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, airport) AS INTEGER) AS rank
  FROM moves GROUP BY airport
)
SELECT * FROM ranked WHERE rank <= 10
