-- uses: cte_clean_extract_flights
-- Per carrier and flying day, arrivals and on-time arrivals of the 28 days ending that day.
daily AS (
  SELECT carrier, flight_date, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE arr_delay BETWEEN -1 AND 1) AS on_time
  FROM flights
  WHERE carrier IS NOT NULL AND flight_date IS NOT NULL AND arr_delay IS NOT NULL
  GROUP BY carrier, flight_date
)
SELECT carrier, flight_date,
       CAST(SUM(n) OVER w AS BIGINT) AS flights_28d,
       CAST(SUM(on_time) OVER w AS BIGINT) AS on_time_28d
FROM daily
WINDOW w AS (PARTITION BY carrier ORDER BY flight_date RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW)
