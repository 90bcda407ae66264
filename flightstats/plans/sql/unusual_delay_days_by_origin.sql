-- uses: cte_clean_extract_flights
-- Days whose mean departure delay is at least three population standard deviations above the origin's mean day.
days AS (
  SELECT origin, flight_date, COUNT(*) AS flights, avg(dep_delay) AS mean_delay
  FROM flights
  WHERE length(origin) = 3 AND flight_date IS NOT NULL AND dep_delay IS NOT NULL
  GROUP BY origin, flight_date
),
scored AS (
  SELECT *, avg(mean_delay) OVER (PARTITION BY origin) AS mu,
         stddev_pop(mean_delay) OVER (PARTITION BY origin) AS sigma
  FROM days
)
SELECT origin, flight_date, flights, mean_delay, (mean_delay - mu) / sigma AS z
FROM scored WHERE sigma > 0 AND (mean_delay - mu) / sigma >= 3
