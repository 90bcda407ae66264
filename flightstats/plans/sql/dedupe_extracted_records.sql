-- uses: cte_clean_extract_flights
-- One row per distinct typed record, with the number of its copies.
SELECT airline_id, carrier, flight_num, flight_date, origin, dest, dep_time, dep_delay,
       arr_time, arr_delay, cancelled, COUNT(*) AS copies
FROM flights
GROUP BY ALL
