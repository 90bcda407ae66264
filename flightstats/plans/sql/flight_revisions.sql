-- uses: cte_clean_raw_flights
-- Versions of a flight in order of receipt; those that differ from the one before.
numbered AS (
  SELECT f.*, m.received_at, ROW_NUMBER() OVER (
           PARTITION BY carrier, flight_num, flight_date, origin, f.file_id ORDER BY line_no DESC) AS from_last
  FROM flights f JOIN ontime_files m ON m.file_id = f.file_id
  WHERE carrier IS NOT NULL AND flight_num IS NOT NULL AND flight_date IS NOT NULL AND origin IS NOT NULL
),
versions AS (
  SELECT *, LAG(file_id) OVER w AS previous_file_id, LAG(dep_delay) OVER w AS old_dep_delay,
         LAG(arr_delay) OVER w AS old_arr_delay, LAG(cancelled) OVER w AS old_cancelled
  FROM numbered WHERE from_last = 1
  WINDOW w AS (PARTITION BY carrier, flight_num, flight_date, origin ORDER BY received_at, file_id)
)
SELECT carrier, flight_num, flight_date, origin, file_id, previous_file_id,
       CAST(received_at AS TIMESTAMP) AS received_at,
       old_dep_delay, dep_delay AS new_dep_delay, old_arr_delay, arr_delay AS new_arr_delay,
       old_cancelled, cancelled AS new_cancelled
FROM versions
WHERE previous_file_id IS NOT NULL
  AND (old_dep_delay IS DISTINCT FROM dep_delay OR old_arr_delay IS DISTINCT FROM arr_delay
       OR old_cancelled IS DISTINCT FROM cancelled)
