-- uses: cte_clean_raw_flights
-- Every journey of each day, leg by leg; the earliest arrival per airport and its fewest legs.
ranked AS (
  SELECT f.*, ROW_NUMBER() OVER (
           PARTITION BY carrier, flight_num, flight_date, origin
           ORDER BY m.received_at DESC, f.file_id DESC, f.line_no DESC) AS version_rank
  FROM flights f JOIN ontime_files m ON m.file_id = f.file_id
  WHERE carrier IS NOT NULL AND flight_num IS NOT NULL AND flight_date IS NOT NULL AND origin IS NOT NULL
),
legs AS (
  SELECT flight_date, origin, dest, arr_time,
         CAST(dep_time[1:2] AS INT) * 60 + CAST(dep_time[3:4] AS INT) AS leaves,
         CAST(arr_time[1:2] AS INT) * 60 + CAST(arr_time[3:4] AS INT) AS arrives
  FROM (SELECT * FROM ranked WHERE version_rank = 1
        AND regexp_full_match(dep_time, '([01][0-9]|2[0-4])[0-5][0-9]')
        AND regexp_full_match(arr_time, '([01][0-9]|2[0-4])[0-5][0-9]'))
  WHERE length(origin) = 3 AND length(dest) = 3 AND cancelled IS DISTINCT FROM 1 AND arr_time > dep_time
),
start AS (SELECT origin FROM legs GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1)
SELECT flight_date, airport, arr_time, legs FROM (
  WITH RECURSIVE journeys AS (
    SELECT flight_date, dest AS airport, arr_time, arrives, 1 AS legs FROM legs WHERE origin = (SELECT origin FROM start)
    UNION
    SELECT l.flight_date, l.dest, l.arr_time, l.arrives, j.legs + 1
    FROM journeys j JOIN legs l ON l.flight_date = j.flight_date AND l.origin = j.airport AND l.leaves >= j.arrives + 30
  )
  SELECT * FROM journeys WHERE airport <> (SELECT origin FROM start)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY flight_date, airport ORDER BY arrives, legs) = 1
)
