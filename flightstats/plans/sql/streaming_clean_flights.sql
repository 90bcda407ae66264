-- uses: cte_clean_raw_flights
-- The typed flights of every non-header raw line, as the stream produces them.
SELECT file_id, line_no, airline_id, carrier, flight_num, flight_date, origin, dest,
       dep_time, dep_delay, arr_time, arr_delay, cancelled
FROM flights
