-- uses: cte_clean_raw_flights
-- Per tail number and day: legs, the first leg's origin and the last leg's destination.
SELECT tail, flight_date, COUNT(*) AS legs,
       arg_min(origin, (crs_dep IS NULL, crs_dep, origin, dest, file_id, line_no)) AS first_origin,
       arg_max(dest, (crs_dep IS NULL, crs_dep, origin, dest, file_id, line_no)) AS last_dest
FROM flights
WHERE tail IS NOT NULL AND flight_date IS NOT NULL AND length(origin) = 3 AND length(dest) = 3
  AND coalesce(cancelled <> 1, true)
GROUP BY tail, flight_date
