-- uses: cte_clean_extract_flights
-- Per carrier and year: arrivals with a delay, those within one minute, and their share.
SELECT carrier, CAST(year(flight_date) AS INTEGER) AS year,
       COUNT(arr_delay) AS flights,
       COUNT(*) FILTER (WHERE arr_delay BETWEEN -1 AND 1) AS on_time,
       CASE WHEN COUNT(arr_delay) > 0
            THEN (COUNT(*) FILTER (WHERE arr_delay BETWEEN -1 AND 1)) / COUNT(arr_delay) END AS rate
FROM flights
WHERE carrier IS NOT NULL AND flight_date IS NOT NULL
GROUP BY carrier, year(flight_date)
