-- uses: cte_clean_raw_flights
-- 2008 punctual legs (cancelled present, both delays within thirty minutes) counted per route label and day.
SELECT coalesce(origin, 'null') || '-' || coalesce(dest, 'null') AS route, flight_date, COUNT(*) AS legs
FROM flights
WHERE year(flight_date) = 2008 AND cancelled IS NOT NULL
  AND dep_delay BETWEEN -30 AND 30 AND arr_delay BETWEEN -30 AND 30
GROUP BY 1, flight_date
