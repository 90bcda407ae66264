-- uses: cte_clean_raw_flights
-- Daily arrivals and arrivals within one minute per carrier, from listed files received within 90 days of the flight.
SELECT f.carrier, f.flight_date, COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE f.arr_delay BETWEEN -1 AND 1) AS on_time
FROM flights f JOIN ontime_files m ON m.file_id = f.file_id
WHERE f.carrier IS NOT NULL AND f.flight_date IS NOT NULL AND f.arr_delay IS NOT NULL
  AND epoch_us(m.received_at) <= ((f.flight_date - DATE '1970-01-01') + 90) * CAST(86400000000 AS BIGINT)
GROUP BY f.carrier, f.flight_date
