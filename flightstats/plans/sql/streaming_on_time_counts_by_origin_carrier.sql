-- uses: cte_clean_extract_flights
-- Total departures within one minute per origin and carrier.
SELECT origin, carrier, COUNT(*) AS flights
FROM flights
WHERE origin IS NOT NULL AND carrier IS NOT NULL AND dep_delay BETWEEN -1 AND 1
GROUP BY origin, carrier
