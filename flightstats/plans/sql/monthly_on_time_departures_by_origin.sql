-- uses: cte_clean_extract_flights
-- Per valid origin and month: departures with a delay and those within one minute.
SELECT origin, CAST(date_trunc('month', flight_date) AS DATE) AS month,
       COUNT(dep_delay) AS departures,
       COUNT(*) FILTER (WHERE dep_delay BETWEEN -1 AND 1) AS on_time
FROM flights
WHERE length(origin) = 3 AND flight_date IS NOT NULL
GROUP BY origin, date_trunc('month', flight_date)
