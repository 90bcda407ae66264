-- uses: cte_clean_extract_flights
-- Per directed route of valid airports: departures with a delay, those within one minute, and their share.
SELECT origin, dest, COUNT(dep_delay) AS flights,
       COUNT(*) FILTER (WHERE dep_delay BETWEEN -1 AND 1) AS on_time,
       CASE WHEN COUNT(dep_delay) > 0
            THEN (COUNT(*) FILTER (WHERE dep_delay BETWEEN -1 AND 1)) / COUNT(dep_delay) END AS rate
FROM flights
WHERE length(origin) = 3 AND length(dest) = 3
GROUP BY origin, dest
