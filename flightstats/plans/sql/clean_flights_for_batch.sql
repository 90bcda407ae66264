-- uses: cte_clean_raw_flights
-- Typed flights of the raw files that the manifest assigns to batch 1.
SELECT file_id, line_no, airline_id, carrier, flight_num, flight_date, origin, dest,
       dep_time, dep_delay, arr_time, arr_delay, cancelled
FROM flights
WHERE file_id IN (SELECT file_id FROM ontime_files WHERE batch = 1)
