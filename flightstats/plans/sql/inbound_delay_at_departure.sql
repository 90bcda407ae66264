-- uses: cte_clean_raw_flights
-- Every departure joined to all earlier arrivals of its aircraft; the last one stays.
ranked AS (
  SELECT f.*, ROW_NUMBER() OVER (
           PARTITION BY carrier, flight_num, flight_date, origin
           ORDER BY m.received_at DESC, f.file_id DESC, f.line_no DESC) AS version_rank
  FROM flights f JOIN ontime_files m ON m.file_id = f.file_id
  WHERE carrier IS NOT NULL AND flight_num IS NOT NULL AND flight_date IS NOT NULL AND origin IS NOT NULL
),
timed AS (
  SELECT *, (flight_date - DATE '1970-01-01') * 1440 AS day,
         CASE WHEN regexp_full_match(crs_dep, '([01][0-9]|2[0-4])[0-5][0-9]')
              THEN CAST(crs_dep[1:2] AS INT) * 60 + CAST(crs_dep[3:4] AS INT) END AS out_at,
         CASE WHEN regexp_full_match(crs_arr, '([01][0-9]|2[0-4])[0-5][0-9]')
              THEN CAST(crs_arr[1:2] AS INT) * 60 + CAST(crs_arr[3:4] AS INT) END AS in_at
  FROM ranked
  WHERE version_rank = 1 AND length(origin) = 3 AND length(dest) = 3 AND cancelled IS DISTINCT FROM 1 AND tail IS NOT NULL
),
departures AS (
  SELECT *, day + out_at + dep_delay AS leaves,
         day + in_at + CASE WHEN in_at < out_at THEN 1440 ELSE 0 END + arr_delay AS lands
  FROM timed WHERE out_at IS NOT NULL AND dep_delay IS NOT NULL
)
SELECT d.carrier, d.flight_num, d.flight_date, d.origin, d.tail, d.dep_delay,
       a.dest AS inbound_dest, a.arr_delay AS inbound_arr_delay, d.leaves - a.lands AS ground_minutes
FROM departures d LEFT JOIN departures a ON a.tail = d.tail AND a.lands <= d.leaves AND a.lands > a.leaves
QUALIFY ROW_NUMBER() OVER (PARTITION BY d.carrier, d.flight_num, d.flight_date, d.origin
  ORDER BY a.lands DESC NULLS LAST, a.carrier DESC, a.flight_num DESC, a.flight_date DESC, a.origin DESC) = 1
