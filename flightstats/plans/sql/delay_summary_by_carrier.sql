-- uses: cte_clean_extract_flights
-- Exact median, mean, minimum and maximum departure delay of each carrier.
SELECT carrier, COUNT(*) AS flights, median(dep_delay) AS median, avg(dep_delay) AS mean,
       min(dep_delay) AS min_delay, max(dep_delay) AS max_delay
FROM flights
WHERE carrier IS NOT NULL AND dep_delay IS NOT NULL
GROUP BY carrier
