-- uses: cte_clean_extract_flights
-- Each carrier's on-time arrivals and rate against exactly the previous year.
rates AS (
  SELECT carrier, CAST(year(flight_date) AS INTEGER) AS year,
         COUNT(*) FILTER (WHERE arr_delay BETWEEN -1 AND 1) AS on_time,
         (COUNT(*) FILTER (WHERE arr_delay BETWEEN -1 AND 1)) / COUNT(arr_delay) AS rate
  FROM flights
  WHERE carrier IS NOT NULL AND flight_date IS NOT NULL
  GROUP BY carrier, year(flight_date)
  HAVING COUNT(arr_delay) > 0
)
SELECT r.carrier, r.year, r.on_time, r.rate, p.on_time AS prev_on_time, p.rate AS prev_rate,
       r.on_time - p.on_time AS change, r.rate - p.rate AS rate_change
FROM rates r LEFT JOIN rates p ON p.carrier = r.carrier AND p.year = r.year - 1
