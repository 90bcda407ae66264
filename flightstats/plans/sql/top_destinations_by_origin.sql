-- uses: cte_clean_extract_flights
-- Per origin, the ten destinations reached by the most departures within one minute.
ranked AS (
  SELECT origin, dest, COUNT(*) AS flights,
         CAST(ROW_NUMBER() OVER (PARTITION BY origin ORDER BY COUNT(*) DESC, dest) AS INTEGER) AS rank
  FROM flights
  WHERE origin IS NOT NULL AND dest IS NOT NULL AND dep_delay BETWEEN -1 AND 1
  GROUP BY origin, dest
)
SELECT * FROM ranked WHERE rank <= 10
