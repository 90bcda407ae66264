-- uses: cte_clean_extract_flights
-- Per origin, the ten carriers with the most departures within one minute.
ranked AS (
  SELECT origin, carrier, COUNT(*) AS flights,
         CAST(ROW_NUMBER() OVER (PARTITION BY origin ORDER BY COUNT(*) DESC, carrier) AS INTEGER) AS rank
  FROM flights
  WHERE origin IS NOT NULL AND carrier IS NOT NULL AND dep_delay BETWEEN -1 AND 1
  GROUP BY origin, carrier
)
SELECT * FROM ranked WHERE rank <= 10
