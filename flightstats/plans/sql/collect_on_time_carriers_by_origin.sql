-- uses: cte_clean_extract_flights
-- Per origin, the sorted carriers of its departures within one minute, one entry per flight.
SELECT origin, list_sort(list(carrier)) AS carriers, COUNT(*) AS items
FROM flights
WHERE origin IS NOT NULL AND carrier IS NOT NULL AND dep_delay BETWEEN -1 AND 1
GROUP BY origin
