-- uses: cte_clean_extract_flights
-- The ten carriers with the most arrivals strictly inside one minute of schedule.
ranked AS (
  SELECT carrier, COUNT(*) AS flights,
         CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, carrier) AS INTEGER) AS rank
  FROM flights
  WHERE carrier IS NOT NULL AND arr_delay > -1 AND arr_delay < 1
  GROUP BY carrier
)
SELECT * FROM ranked WHERE rank <= 10
