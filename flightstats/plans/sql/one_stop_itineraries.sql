-- uses: cte_clean_extract_flights
-- Every pair of connecting legs, ranked by arrival, departure and names.
legs AS (
  SELECT DISTINCT flight_date, origin, dest, dep_time, arr_time,
         coalesce(carrier, 'null') || '-' || coalesce(flight_num, 'null') AS flight,
         CAST(dep_time[1:2] AS INT) * 60 + CAST(dep_time[3:4] AS INT) AS leaves,
         CAST(arr_time[1:2] AS INT) * 60 + CAST(arr_time[3:4] AS INT) AS arrives
  FROM (SELECT * FROM flights
        WHERE regexp_full_match(dep_time, '([01][0-9]|2[0-4])[0-5][0-9]')
          AND regexp_full_match(arr_time, '([01][0-9]|2[0-4])[0-5][0-9]'))
  WHERE flight_date IS NOT NULL AND length(origin) = 3 AND length(dest) = 3
    AND cancelled IS DISTINCT FROM 1 AND arr_time > dep_time
)
SELECT a.flight_date, a.origin, b.dest, a.dest AS via, a.flight AS first_flight, b.flight AS second_flight,
       a.dep_time, b.arr_time
FROM legs a JOIN legs b ON b.flight_date = a.flight_date AND b.origin = a.dest
  AND b.leaves BETWEEN a.arrives + 30 AND a.arrives + 240
WHERE a.origin <> a.dest AND b.origin <> b.dest AND a.origin <> b.dest
QUALIFY ROW_NUMBER() OVER (PARTITION BY a.flight_date, a.origin, b.dest
  ORDER BY b.arrives, a.leaves DESC, a.dest, a.flight, b.flight) = 1
