-- uses: cte_clean_extract_flights
-- Departures, arrivals and movements of each valid airport in each year.
moves AS (
  SELECT year(flight_date) AS year, origin AS airport, 1 AS dep, 0 AS arr
  FROM flights WHERE flight_date IS NOT NULL AND length(origin) = 3
  UNION ALL
  SELECT year(flight_date), dest, 0, 1
  FROM flights WHERE flight_date IS NOT NULL AND length(dest) = 3
)
SELECT CAST(year AS INTEGER) AS year, airport, CAST(sum(dep) AS BIGINT) AS departures,
       CAST(sum(arr) AS BIGINT) AS arrivals, COUNT(*) AS movements
FROM moves GROUP BY year, airport
