-- uses: cte_clean_extract_flights
-- Exact median and 90th percentile arrival delay per carrier and year.
SELECT carrier, CAST(year(flight_date) AS INTEGER) AS year, COUNT(*) AS flights,
       quantile_cont(arr_delay, 0.5) AS median, quantile_cont(arr_delay, 0.9) AS p90
FROM flights
WHERE carrier IS NOT NULL AND flight_date IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY carrier, year(flight_date)
