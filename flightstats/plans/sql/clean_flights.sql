-- uses: cte_clean_raw_flights
-- Typed flights of every non-header raw line.
SELECT file_id, line_no, airline_id, carrier, flight_num, flight_date, origin, dest,
       dep_time, dep_delay, arr_time, arr_delay, cancelled
FROM flights
