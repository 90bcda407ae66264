-- uses: cte_clean_extract_flights
-- Every carrier of every directed route, ranked by arrivals within one minute.
SELECT origin, dest, carrier, COUNT(*) AS flights,
       CAST(ROW_NUMBER() OVER (PARTITION BY origin, dest ORDER BY COUNT(*) DESC, carrier) AS INTEGER) AS rank
FROM flights
WHERE origin IS NOT NULL AND dest IS NOT NULL AND carrier IS NOT NULL AND arr_delay BETWEEN -1 AND 1
GROUP BY origin, dest, carrier
