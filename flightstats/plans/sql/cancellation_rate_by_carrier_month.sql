-- uses: cte_clean_extract_flights
-- Per carrier and month: flights with a cancelled value, the cancelled ones, and their share.
SELECT carrier, CAST(date_trunc('month', flight_date) AS DATE) AS month,
       COUNT(cancelled) AS flights,
       COUNT(*) FILTER (WHERE cancelled = 1) AS cancelled,
       CASE WHEN COUNT(cancelled) > 0
            THEN (COUNT(*) FILTER (WHERE cancelled = 1)) / COUNT(cancelled) END AS rate
FROM flights
WHERE carrier IS NOT NULL AND flight_date IS NOT NULL
GROUP BY carrier, date_trunc('month', flight_date)
