-- uses: cte_clean_raw_flights
-- The final incrementally cleaned table: one row per (file, line) of a listed file's non-header lines.
SELECT DISTINCT file_id, line_no, airline_id, carrier, flight_num, flight_date, origin, dest,
       dep_time, dep_delay, arr_time, arr_delay, cancelled
FROM flights
WHERE file_id IN (SELECT file_id FROM ontime_files)
