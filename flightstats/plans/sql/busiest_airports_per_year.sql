-- uses: cte_clean_extract_flights
-- Per year, the ten airports with the most departures plus arrivals.
moves AS (
  SELECT year(flight_date) AS year, origin AS airport FROM flights
  WHERE flight_date IS NOT NULL AND length(origin) = 3
  UNION ALL
  SELECT year(flight_date), dest FROM flights WHERE flight_date IS NOT NULL AND length(dest) = 3
),
ranked AS (
  SELECT CAST(year AS INTEGER) AS year, airport, COUNT(*) AS movements,
         CAST(ROW_NUMBER() OVER (PARTITION BY year ORDER BY COUNT(*) DESC, airport) AS INTEGER) AS rank
  FROM moves GROUP BY year, airport
)
SELECT * FROM ranked WHERE rank <= 10
