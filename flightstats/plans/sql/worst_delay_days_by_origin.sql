-- uses: cte_clean_extract_flights
-- Per valid origin, the ten days with the highest mean departure delay.
days AS (
  SELECT origin, flight_date, COUNT(*) AS flights, avg(dep_delay) AS mean_delay
  FROM flights
  WHERE length(origin) = 3 AND flight_date IS NOT NULL AND dep_delay IS NOT NULL
  GROUP BY origin, flight_date
),
ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY origin ORDER BY mean_delay DESC, flight_date) AS INTEGER) AS rank
  FROM days
)
SELECT * FROM ranked WHERE rank <= 10
