-- uses: cte_clean_raw_flights
-- 2008 legs with cancelled present and both delays within thirty minutes.
SELECT flight_date,
       coalesce(origin, 'null') || '-' || coalesce(dest, 'null') AS route,
       coalesce(carrier, 'null') || '-' || coalesce(flight_num, 'null') AS flight,
       dep_time, arr_time
FROM flights
WHERE year(flight_date) = 2008 AND cancelled IS NOT NULL
  AND dep_delay BETWEEN -30 AND 30 AND arr_delay BETWEEN -30 AND 30
