-- uses: cte_clean_extract_flights
-- Per (year, origin), the ten carriers with the most departures within one minute.
ranked AS (
  SELECT CAST(year(flight_date) AS INTEGER) AS year, origin, carrier, COUNT(*) AS flights,
         CAST(ROW_NUMBER() OVER (PARTITION BY year(flight_date), origin ORDER BY COUNT(*) DESC, carrier) AS INTEGER) AS rank
  FROM flights
  WHERE flight_date IS NOT NULL AND origin IS NOT NULL AND carrier IS NOT NULL AND dep_delay BETWEEN -1 AND 1
  GROUP BY year(flight_date), origin, carrier
)
SELECT * FROM ranked WHERE rank <= 10
