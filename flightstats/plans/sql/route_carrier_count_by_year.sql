-- uses: cte_clean_extract_flights
-- Per directed route of valid airports and year: distinct carriers and flights.
SELECT origin, dest, CAST(year(flight_date) AS INTEGER) AS year,
       COUNT(DISTINCT carrier) AS carriers, COUNT(*) AS flights
FROM flights
WHERE length(origin) = 3 AND length(dest) = 3 AND flight_date IS NOT NULL
GROUP BY origin, dest, year(flight_date)
