-- uses: cte_clean_extract_flights
-- Each flight number's legs of a day, as routes ordered by departure time (missing last), origin, dest.
SELECT carrier, flight_num, flight_date, COUNT(*) AS legs,
       list(origin || '-' || dest ORDER BY dep_time ASC NULLS LAST, origin, dest) AS stops
FROM flights
WHERE carrier IS NOT NULL AND flight_num IS NOT NULL AND flight_date IS NOT NULL
  AND length(origin) = 3 AND length(dest) = 3 AND coalesce(cancelled <> 1, true)
GROUP BY carrier, flight_num, flight_date
