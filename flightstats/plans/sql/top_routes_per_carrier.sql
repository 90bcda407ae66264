-- uses: cte_clean_extract_flights
-- Per carrier, the ten directed routes with the most departures within one minute.
ranked AS (
  SELECT carrier, origin, dest, COUNT(*) AS flights,
         CAST(ROW_NUMBER() OVER (PARTITION BY carrier ORDER BY COUNT(*) DESC, origin, dest) AS INTEGER) AS rank
  FROM flights
  WHERE carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND dep_delay BETWEEN -1 AND 1
  GROUP BY carrier, origin, dest
)
SELECT * FROM ranked WHERE rank <= 10
