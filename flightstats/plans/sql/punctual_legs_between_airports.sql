-- uses: cte_clean_raw_flights
-- 2008 punctual legs whose endpoints are both among the ten busiest airports of the raw flights.
moves AS (
  SELECT origin AS airport FROM flights WHERE length(origin) = 3
  UNION ALL
  SELECT dest FROM flights WHERE length(dest) = 3
),
hubs AS (
  SELECT airport FROM moves GROUP BY airport ORDER BY COUNT(*) DESC, airport LIMIT 10
)
SELECT flight_date,
       coalesce(origin, 'null') || '-' || coalesce(dest, 'null') AS route,
       coalesce(carrier, 'null') || '-' || coalesce(flight_num, 'null') AS flight,
       dep_time, arr_time
FROM flights
WHERE year(flight_date) = 2008 AND cancelled IS NOT NULL
  AND dep_delay BETWEEN -30 AND 30 AND arr_delay BETWEEN -30 AND 30
  AND origin IN (SELECT airport FROM hubs) AND dest IN (SELECT airport FROM hubs)
