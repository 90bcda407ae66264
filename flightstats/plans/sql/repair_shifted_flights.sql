-- uses: cte_lines_without_quoted_commas, cte_clean_raw_flights
-- Lines with a comma inside quotes, read as if that comma were not there.
SELECT file_id, line_no, airline_id, carrier, flight_num, flight_date, origin, dest,
       dep_time, dep_delay, arr_time, arr_delay, cancelled
FROM flights
