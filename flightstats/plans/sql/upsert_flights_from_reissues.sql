-- uses: cte_clean_raw_flights
-- One row per flight key from listed files: the version from the latest-received file, then greater file id and line.
ranked AS (
  SELECT f.*, ROW_NUMBER() OVER (
           PARTITION BY carrier, flight_num, flight_date, origin
           ORDER BY m.received_at DESC, f.file_id DESC, f.line_no DESC) AS version_rank
  FROM flights f JOIN ontime_files m ON m.file_id = f.file_id
  WHERE carrier IS NOT NULL AND flight_num IS NOT NULL AND flight_date IS NOT NULL AND origin IS NOT NULL
)
SELECT file_id, line_no, airline_id, carrier, flight_num, flight_date, origin, dest,
       dep_time, dep_delay, arr_time, arr_delay, cancelled
FROM ranked WHERE version_rank = 1
