-- uses: cte_clean_extract_flights
-- Each carrier's share of departures at each valid origin airport.
counts AS (
  SELECT origin, carrier, COUNT(*) AS departures
  FROM flights WHERE length(origin) = 3 AND carrier IS NOT NULL
  GROUP BY origin, carrier
)
SELECT origin, carrier, departures,
       departures / SUM(departures) OVER (PARTITION BY origin) AS share
FROM counts
