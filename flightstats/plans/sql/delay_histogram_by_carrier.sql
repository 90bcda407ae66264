-- uses: cte_clean_extract_flights
-- Arrival delays per carrier in fifteen-minute buckets.
SELECT carrier, CAST(floor(arr_delay / 15) AS INTEGER) AS bucket,
       CAST(floor(arr_delay / 15) * 15 AS INTEGER) AS lower_minutes, COUNT(*) AS flights
FROM flights
WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY carrier, floor(arr_delay / 15)
