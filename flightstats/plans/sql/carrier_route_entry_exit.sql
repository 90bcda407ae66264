-- uses: cte_clean_extract_flights
-- First and last date, flights and active years of each carrier on each route of valid airports.
SELECT carrier, origin, dest, min(flight_date) AS first_date, max(flight_date) AS last_date,
       COUNT(*) AS flights, COUNT(DISTINCT year(flight_date)) AS active_years
FROM flights
WHERE carrier IS NOT NULL AND flight_date IS NOT NULL AND length(origin) = 3 AND length(dest) = 3
  AND coalesce(cancelled <> 1, true)
GROUP BY carrier, origin, dest
