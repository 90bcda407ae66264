-- uses: cte_clean_extract_flights
-- Least-squares slope of the yearly mean arrival delay per route, for routes with two or more years.
yearly AS (
  SELECT origin, dest, CAST(year(flight_date) AS DOUBLE) AS year, avg(arr_delay) AS mean,
         SUM(arr_delay) AS total, COUNT(*) AS n
  FROM flights
  WHERE length(origin) = 3 AND length(dest) = 3 AND arr_delay IS NOT NULL
  GROUP BY origin, dest, year(flight_date)
)
SELECT origin, dest, COUNT(year) AS years, covar_pop(year, mean) / var_pop(year) AS slope,
       SUM(total) / SUM(n) AS mean_delay
FROM yearly GROUP BY origin, dest HAVING COUNT(year) >= 2
